"""A distributed nearest-neighbour join over rows with a numeric ``vector`` column."""

from fadeline.neighbours import block, parcels, visits
from fadeline.shipping import register_pickle_by_value

register_pickle_by_value(block)
register_pickle_by_value(parcels)
register_pickle_by_value(visits)

"""Column names, table schemas and default analysis parameters."""

# Required header columns for a readings CSV file, in their usual order.
CSV_HEADER = (
    "Battery_ID",
    "Cycle_Number",
    "Time_Seconds",
    "Voltage_V",
    "Current_A",
    "Temperature_C",
    "Capacity_Ah",
)

CYCLE_KEY = ("battery_id", "cycle_number")
READING_KEY = (*CYCLE_KEY, "time_seconds")
SENSOR_COLUMNS = ("voltage_v", "current_a", "temperature_c")
MEASUREMENT_COLUMNS = ("time_seconds", *SENSOR_COLUMNS, "capacity_ah")
READING_COLUMNS = (*CYCLE_KEY, *MEASUREMENT_COLUMNS)

SENSOR_STATISTICS = tuple(
    f"{sensor}_{statistic}"
    for sensor in SENSOR_COLUMNS
    for statistic in ("mean", "std", "min", "max")
)
CYCLE_STATISTICS = ("time_seconds_max", *SENSOR_STATISTICS, "capacity_ah")
CYCLE_MEANS = (
    "time_seconds_max",
    "voltage_v_mean",
    "current_a_mean",
    "temperature_c_mean",
    "capacity_ah",
)
HEALTH_COLUMNS = ("initial_capacity_ah", "soh_percent")

LABEL = "rul_cycles"
FEATURES = ("cycle_number", *CYCLE_STATISTICS, *HEALTH_COLUMNS, "normalized_cycle")
# normalized_cycle needs a battery's final cycle, which is unknown while it is in service.
IN_SERVICE_FEATURES = tuple(name for name in FEATURES if name != "normalized_cycle")

LIGHT_CYCLE_COLUMNS = (*CYCLE_KEY, *CYCLE_MEANS, *HEALTH_COLUMNS)
CYCLE_COLUMNS = (
    *CYCLE_KEY,
    *CYCLE_STATISTICS,
    *HEALTH_COLUMNS,
    "eol_cycle",
    LABEL,
    "normalized_cycle",
)
MODELLING_COLUMNS = ("battery_id", *FEATURES, LABEL)
SCALED_COLUMNS = (*CYCLE_KEY, *(f"{name}_z" for name in FEATURES), LABEL)

# A battery reaches end of life when its capacity falls to this fraction of its initial capacity.
DEFAULT_EOL_RATIO = 0.8
MIN_EOL_RATIO = 0.7
MAX_EOL_RATIO = 0.9
EOL_PERCENTS = tuple(range(70, 91))

SEED = 42
TEST_FRACTION = 0.2
NUM_FOLDS = 5

_NON_DOUBLE_TYPES = {
    "battery_id": "string",
    "cycle_number": "bigint",
    "eol_cycle": "bigint",
    "rul_cycles": "bigint",
}


def get_column_type(name: str) -> str:
    """Return the Spark SQL type of a reading or cycle column."""
    return _NON_DOUBLE_TYPES.get(name, "double")


def build_schema_ddl(*names: str) -> str:
    """Build a DDL schema string for the given reading or cycle columns."""
    return ", ".join(f"{name} {get_column_type(name)}" for name in names)

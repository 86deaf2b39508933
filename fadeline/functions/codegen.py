"""Code generation workaround that keeps large SQL expressions JIT-compilable."""


def split_codegen_methods(sql_expr: str) -> str:
    """Wrap a numeric SQL expression so that Spark compiles it into several methods.

    Whole-stage codegen emits one method per expression, and the JVM does not JIT-compile methods
    above 8 KB. Adding a higher-order function, here a no-op sum over an empty array, excludes the
    operator from whole-stage codegen, so Spark splits long expressions. This needs no change to
    the session config.
    """
    return f"({sql_expr} + aggregate(array(), 0d, (total, none) -> total))"

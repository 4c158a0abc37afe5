"""swipeguard: card-payment fraud screening on Spark.

Batch layer: builds one profile per card (spending limit, credit score, last
genuine place and time) from the transaction ledger.  Screening layer: labels
each incoming transaction FRAUD or GENUINE by amount, score and travel-speed
rules, on tables or on a Structured Streaming source, and records every verdict
in the ledger that feeds the next profile build.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value when Spark sends them to Python workers.

    The fold and state functions run on executors; registering the package
    means executors do not need it installed (``--py-files`` also works).
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()

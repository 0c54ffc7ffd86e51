"""trafficlens: API traffic analytics on Spark.

Request logs, labelled HTTP corpora, service telemetry and detection histories
go in as DataFrames; window features, attack and anomaly detections, client
risk scores and blocklists, reports, drift checks and trained models come out.

Every operator is a plain ``DataFrame -> DataFrame`` function (or a small
family of them) that composes with ``DataFrame.transform``.  Thresholds,
window sizes and the "as of" instant are arguments; nothing reads the wall
clock and nothing collects request rows to the driver.
"""

import sys

from pyspark import cloudpickle

from trafficlens.session import get_session

# Python functions that run inside tasks (grouped pandas folds, model
# scoring) are shipped by value, so workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["get_session"]

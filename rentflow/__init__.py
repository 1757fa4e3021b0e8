"""rentflow: a Spark engine for keyed car-reservation streams.

It reads a catalogue topic of car listings and a topic of reserve/cancel
requests, keeps the latest request per car, joins the two as changing
tables, decides every joined command against the car's current state and
routes accepted changes and explained rejections to two keyed outputs.
The same rules run as batch DataFrame jobs over stored history and as a
checkpointed Structured Streaming query.
"""

NOW_DEFAULT = "2026-06-01T00:00:00"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python workers need not have this package installed: functions that run in
# tasks (Arrow kernels, stateful processors) are shipped by value.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

"""Generic DataFrame operators: newest version per key, rankings, version intervals."""

from lakegmv.operators.latest import latest_per_key
from lakegmv.operators.topn import top_k, top_n_per_group
from lakegmv.operators.versions import explode_onto_dates, valid_on, version_intervals

__all__ = ["explode_onto_dates", "latest_per_key", "top_k", "top_n_per_group", "valid_on",
           "version_intervals"]

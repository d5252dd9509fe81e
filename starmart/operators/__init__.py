"""Generic DataFrame operators: survivors per key, dense numbering, key lookups, top-k.

They take column names as parameters and know nothing of the sales model.
Each is written to stay distributed when one key holds a large share of rows.
"""

from starmart.operators.dedup import distinct_rows, first_row_per_key
from starmart.operators.lookup import lookup_key
from starmart.operators.sequence import sequence_number
from starmart.operators.topk import top_k, top_per_group

__all__ = [
    "distinct_rows", "first_row_per_key", "lookup_key", "sequence_number",
    "top_k", "top_per_group",
]

"""Validation faults for export rows.

A row's faults are encoded as a bitmask with one bit per entry of ``FAULTS``, which is cheap to test, shuffle and
group by. The bitmask is decoded to text only for the few rows that are reported.
"""

from cytotally.functions.sql import array_of
from cytotally.schema import INTEGER_COLUMNS, MEASUREMENT_COLUMNS

# Sample columns are required on every row; attributes are required only on a subject's first row.
REQUIRED_ON_SAMPLES = ("subject", "sample", *MEASUREMENT_COLUMNS)
REQUIRED_ATTRIBUTES = ("project", "condition", "age", "sex", "treatment")
REQUIRED = (*REQUIRED_ON_SAMPLES, *REQUIRED_ATTRIBUTES)

FAULTS = (
    *(f"missing {column}" for column in REQUIRED),
    *(f"invalid {column}" for column in INTEGER_COLUMNS),
    "more fields than the header",
)
_FAULT_BITS = {fault: 1 << index for index, fault in enumerate(FAULTS)}


def missing_bit(column: str) -> int:
    """Return the fault bit for a missing value, or 0 if the column is optional."""
    return _FAULT_BITS.get(f"missing {column}", 0)


def invalid_bit(column: str) -> int:
    """Return the fault bit for an unparseable integer, or 0 for a string column."""
    return _FAULT_BITS.get(f"invalid {column}", 0)


def fault_mask(*columns: str) -> int:
    """Return the bitmask of all faults for the given export columns."""
    return sum(missing_bit(column) + invalid_bit(column) for column in columns)


SAMPLE_FAULT_MASK = fault_mask(*REQUIRED_ON_SAMPLES)
ATTRIBUTE_FAULT_MASK = fault_mask(*REQUIRED_ATTRIBUTES)
EXTRA_FIELDS_BIT = _FAULT_BITS["more fields than the header"]


def has_any_fault(mask: int) -> str:
    """Return a SQL predicate that checks whether the ``faults`` column has any bit of ``mask`` set."""
    return f"(faults & {mask} != 0)"


def describe_faults(mask_expr: str = "faults") -> str:
    """SQL for a set of bits as text, as in ``missing sample; invalid b_cell``."""
    fault_names = array_of(f"'{fault}'" for fault in FAULTS)
    return f"array_join(filter({fault_names}, (name, place) -> getbit({mask_expr}, place) = 1), '; ')"

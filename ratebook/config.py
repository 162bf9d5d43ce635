"""Target index configuration and currency exclusions."""

from dataclasses import dataclass
from datetime import date

# Currency codes that are never published, mapped to the reason for exclusion.
EXCLUSION_REASONS = {
    "BOV": "unit of account",
    "CLF": "unit of account",
    "COU": "unit of account",
    "CUC": "equal to the dollar",
    "GBX": "hundredth of a currency",
    "ILX": "hundredth of a currency",
    "UYW": "unit of account",
    "UYI": "unit of account",
    "ZWL": "unstable",
    "999": "placeholder",
}
EXCLUDED_CODES = tuple(EXCLUSION_REASONS)

# Excluded codes that are not independent currencies. Drafts exclude only these.
PSEUDO_CURRENCIES = tuple(
    code for code, reason in EXCLUSION_REASONS.items() if reason != "unstable"
)

# Default row limit for previews and top-N queries.
PREVIEW_ROWS = 1000


@dataclass(frozen=True)
class RateIndex:
    """Configuration for an index in the time-series store that is loaded from vendor rates.

    Attributes:
        index_id: ID of the index that observations are written to.
        level_id: ID of the catalog level whose items define the index's series.
        excluded: Currency codes to skip when loading (exact match).
        history_start: Exclusive start date for the initial load of an empty index.
    """

    index_id: int = 4884
    level_id: int = 58
    excluded: tuple[str, ...] = EXCLUDED_CODES
    history_start: date = date(1960, 1, 1)


# Published index: two series per currency, such as CADUSD and USDCAD.
FX_INDEX = RateIndex()

# Draft index: one series per currency, holding its USD value and matched by name.
DRAFT_INDEX = RateIndex(index_id=4789)

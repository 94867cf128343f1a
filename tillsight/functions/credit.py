"""Expected profit model for installment sales with default risk."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, lit, try_divide, when

from tillsight.functions.columns import ColumnOrName, as_column

# Maximum plan length offered, and the sentinel that POS terminals send for a data entry error.
MAX_INSTALLMENTS = 12
INSTALLMENT_ERROR_CODE = 999


def is_installment_plan(installments: ColumnOrName = "installments") -> Column:
    """Check whether a purchase has multiple installments. Both 0 and 1 mean a single payment."""
    return as_column(installments) > 1


def has_usable_installments(installments: ColumnOrName = "installments") -> Column:
    """Check whether the count is valid for the profit model. Negative counts are accepted as a single payment."""
    return as_column(installments).isNotNull() & (
        as_column(installments) != INSTALLMENT_ERROR_CODE
    )


def default_probability(installments: ColumnOrName, default_rate: Column) -> Column:
    """Return the cumulative probability of default over a plan, given the monthly default rate."""
    return 1 - F.pow(1 - default_rate, as_column(installments))


def expected_loss_rate(installments: ColumnOrName, default_rate: Column) -> Column:
    """Return the expected credit loss as a fraction of the sale price.

    Assumes a defaulting buyer has paid half of the installments, rounded down. Single payments have no default risk.
    """
    count = as_column(installments)
    unpaid_share = try_divide(ceil(count / 2), count)
    return when(
        is_installment_plan(count),
        default_probability(count, default_rate) * unpaid_share,
    ).otherwise(0.0)


@dataclass(frozen=True)
class CreditTerms:
    """Profit model assumptions: the monthly default rate and the gross margin on a fully paid sale."""

    default_rate: float = 0.229
    gross_margin: float = 0.25

    def __post_init__(self) -> None:
        if not (0 <= self.default_rate < 1 and 0 <= self.gross_margin <= 1):
            raise ValueError(f"rates must be fractions between 0 and 1: {self}")

    def default_probability(
        self, installments: ColumnOrName = "installments"
    ) -> Column:
        return default_probability(installments, lit(self.default_rate))

    def expected_margin(self, installments: ColumnOrName = "installments") -> Column:
        """Return the expected profit per unit of revenue."""
        return self.gross_margin - expected_loss_rate(
            installments, lit(self.default_rate)
        )


STANDARD_TERMS = CreditTerms()

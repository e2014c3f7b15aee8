"""Format numbers as right-aligned, fixed-width strings.

Spark's `to_char` cannot round or use spaces as thousands separators. `format_number` is slow and
rounds HALF_EVEN, while money needs HALF_UP. Casting to decimal avoids these problems.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format masks for tax rates and amounts. The output has one extra leading character for the sign.
RATE_MASK = "##.##"
AMOUNT_MASK = "### ### ###.###"


def format_tax_rate(percentage: Column) -> Column:
    """Format a rate to width 6 with two decimals: 5.555 gives `'  5.56'`, 100 gives `' ##.##'`."""
    return format_with_mask(percentage, RATE_MASK)


def format_amount(amount: Column) -> Column:
    """Format to width 16 with three decimals and space-separated thousands: `'1 234.500'`."""
    return format_with_mask(amount, AMOUNT_MASK)


def format_with_mask(number: Column, mask: str) -> Column:
    """Format a number using the `#` placeholders in `mask`. On overflow, show the mask itself."""
    ungrouped_mask = mask.replace(" ", "")
    rounded = number.try_cast(
        f"decimal({ungrouped_mask.count('#')},{len(ungrouped_mask.partition('.')[2])})"
    )
    text = F.coalesce(
        F.lpad(rounded.cast("string"), len(ungrouped_mask) + 1, " "),
        F.when(number > 0, f" {ungrouped_mask}").when(number < 0, f"-{ungrouped_mask}"),
    )
    for position, character in enumerate(mask, start=2):
        if character == " ":
            text = F.overlay(text, F.lit(" "), position, 0)
    # If a thousands separator follows the minus sign, move the sign next to the digits.
    return F.replace(text, F.lit("- "), F.lit(" -"))

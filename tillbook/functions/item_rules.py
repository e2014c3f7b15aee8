"""Item identification and valuation rules. The expressions expect ticket lines joined to `sku`.

Tills record services and placeholder SKUs at zero and store the amount paid in the `_initial`
columns. Gift cards are also recorded at zero, with the face value as the unit price.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.config import ReportConfig
from tillbook.functions.measures import MEASURES
from tillbook.functions.predicates import is_known_and_not_in


def is_service(config: ReportConfig) -> Column:
    """Match service lines. Ids are compared as strings because tills also send non-numeric ids."""
    return F.col("item_id").isin([item.item_id for item in config.service_items])


def is_placeholder(config: ReportConfig) -> Column:
    """Match lines with the placeholder SKU and a non-exempt item id."""
    has_placeholder_sku = F.col("sku_code") == config.placeholder_sku
    return has_placeholder_sku & is_known_and_not_in("item_id", config.exempt_items)


def is_priced_per_unit(config: ReportConfig) -> Column:
    return F.col("family_id") == config.unit_price_family


def uses_initial_values(config: ReportConfig) -> Column:
    """Match lines whose actual measures are stored in the `_initial` columns."""
    return is_service(config) | is_placeholder(config)


def item_class(config: ReportConfig) -> Column:
    """Return the item id, mapping ids with no specific rule to one sentinel: they behave alike."""
    special_ids = [
        *(item.item_id for item in config.service_items),
        *config.exempt_items,
    ]
    sentinel = max(special_ids, key=len, default="") + "*"
    return F.when(is_known_and_not_in("item_id", special_ids), sentinel).otherwise(
        F.col("item_id")
    )


def item_number() -> Column:
    """Cast the item id to bigint, returning null if it is not numeric."""
    return F.col("item_id").try_cast("bigint")


def item_code(config: ReportConfig) -> Column:
    """Return the numeric item id for services and the SKU code otherwise."""
    return F.when(is_service(config), item_number()).otherwise(F.col("sku_code"))


def item_label(config: ReportConfig) -> Column:
    """Return the configured label for services and the model label otherwise."""
    labels = [
        F.when(F.col("item_id") == item.item_id, item.label)
        for item in config.service_items
    ]
    return F.coalesce(*labels, F.col("model_label"))


def reported_measures(config: ReportConfig) -> dict[str, Column]:
    """Return expressions for a line's reported quantity and four amounts, keyed by measure."""
    use_initial = uses_initial_values(config)
    measures = {
        name: F.when(use_initial, F.col(f"{name}_initial")).otherwise(F.col(name))
        for name in MEASURES
    }
    face_value = F.when(is_priced_per_unit(config), F.col("unit_price"))
    return {**measures, "gross": face_value.otherwise(measures["gross"])}


def item_rule(config: ReportConfig) -> Column:
    """Return the name of the rule that determines a line's reported gross amount."""
    return F.coalesce(
        F.when(is_priced_per_unit(config), "unit_price"),
        *(
            F.when(F.col("item_id") == item.item_id, item.name)
            for item in config.service_items
        ),
        F.when(is_placeholder(config), "placeholder"),
        F.lit("regular"),
    )

"""City click shares, in tenths of a percent, and the text remark built from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label of the remainder after the two leading cities ("other").
OTHER_LABEL = "其他"


def share_tenths(part: Column, whole: Column) -> Column:
    """floor(part / whole * 1000 + 0.5) in double precision, in that order."""
    return F.floor(part.cast("double") / whole.cast("double") * F.lit(1000.0) + F.lit(0.5))


def tenths_text(tenths: Column) -> Column:
    """A tenths count as a percentage with exactly one decimal: 333 -> '33.3'."""
    mag = F.abs(tenths)
    sign = F.when(tenths < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, (mag / 10).cast("long").cast("string"), F.lit("."),
                    (mag % 10).cast("string"))


def ranked_shares(cities: Column, total: Column) -> Column:
    """Sort an array of struct(city_name, clicks) by share, then name.

    Returns an array of struct(neg_tenths, city_name, tenths, clicks), best
    first: tenths descending, then city_name ascending byte-wise.
    """
    with_tenths = F.transform(cities, lambda c: F.struct(
        (-share_tenths(c["clicks"], total)).alias("neg_tenths"),
        c["city_name"].alias("city_name"),
        share_tenths(c["clicks"], total).alias("tenths"),
        c["clicks"].alias("clicks"),
    ))
    return F.array_sort(with_tenths)


def city_remark(ranked: Column, leaders: int = 2, other_label: str = OTHER_LABEL) -> Column:
    """'A:50.0%,B:30.0%' plus ',其他:R%' when more than ``leaders`` cities share the group.

    ``ranked`` is the output of :func:`ranked_shares`.  R is 1000 minus the
    leaders' rounded tenths, so it can be 0.0.
    """
    top = F.slice(ranked, 1, leaders)
    head = F.array_join(F.transform(
        top, lambda c: F.concat(c["city_name"], F.lit(":"), tenths_text(c["tenths"]), F.lit("%"))), ",")
    rest = F.lit(1000) - F.aggregate(top, F.lit(0).cast("long"), lambda acc, c: acc + c["tenths"])
    tail = F.concat(F.lit("," + other_label + ":"), tenths_text(rest), F.lit("%"))
    return F.when(F.size(ranked) > leaders, F.concat(head, tail)).otherwise(head)

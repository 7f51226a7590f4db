"""Exact means of doubles, by sums that merge in any order.

A value counts by its text in Spark, which reads back as the same double: as a decimal
with up to ten decimals, times a power of ten. Usual values have the power 0, the others a multiple of ten. Totals are
kept apart by power, so nothing is rounded however far the values lie apart: 1e300,
1 and -1e300 have the sum 1. A power's total holds a billion values of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 10
SUM_TYPE = f"decimal(38,{SCALE})"
WHOLE = 9e15  # doubles hold all whole numbers up to here

_NUMBER = "decimal(38,0)"
_BLOCK = f"{10 ** SCALE}BD"


def power_of(value: Column) -> Column:
    """The power of ten that a value is summed by."""
    size = F.abs(value)
    usual = F.lit(False)
    for unit in (1e3, 10.0 ** SCALE):
        usual = usual | (size < WHOLE / unit) & (F.rint(value * unit) / unit == value)
    # Of the up to eighteen digits, at least eight stand before the decimal point.
    return F.when(usual, 0).otherwise(F.floor((F.floor(F.log10(size)) - 8) / SCALE) * SCALE).cast("int")


def in_power(value: Column, power: Column) -> Column:
    """The value divided by ten to its power."""
    text = F.split(value.cast("string"), "E")
    exponent = F.coalesce(F.get(text, F.lit(1)).cast("int"), F.lit(0)) - power
    return F.when(power == 0, value.cast(SUM_TYPE)) \
        .otherwise(F.concat(text[0], F.lit("E"), exponent.cast("string")).cast(SUM_TYPE))


def mean_two_decimals(total: Column, count: Column) -> Column:
    """Exact mean total / count rounded half-up (away from zero) to two
    decimals, computed in integers so no intermediate rounding occurs."""
    scaled = (total * F.lit(10 ** SCALE)).cast(_NUMBER)
    denom = (count.cast(_NUMBER) * F.lit(10 ** (SCALE - 2)).cast(_NUMBER))
    numer = F.abs(scaled) * 2 + denom
    cents = (numer - F.pmod(numer, denom * 2)) / (denom * 2)
    signed = F.when(scaled < 0, -cents).otherwise(cents)
    return (signed / 100).cast("decimal(38,2)")


def _carried(sign: str, added: int = 0) -> str:
    """SQL for the sum times ``sign``, as blocks of ten digits from the highest on, and what
    is carried beyond them: -1 if the result is negative. ``added`` is added for each value."""
    total = "coalesce(totals[power], 0BD)"
    units = f"cast(floor({total}) * {_BLOCK} AS {_NUMBER}) + " \
            f"cast(pmod({total}, 1BD) * {_BLOCK} AS {_NUMBER})"
    return f"""aggregate(sequence(least(array_min(map_keys(totals)), 0) - 50, top, {SCALE}),
        named_struct('carry', cast(0 AS {_NUMBER}), 'blocks', cast(array() AS array<{_NUMBER}>)),
        (s, power) -> transform(array(cast(
            s.carry + {sign} * ({units}) + IF(power = 0, {added}BD * readings, 0BD) AS {_NUMBER})), t -> named_struct(
                'carry', cast((t - pmod(t, {_BLOCK})) / {_BLOCK} AS {_NUMBER}),
                'blocks', concat(array(cast(pmod(t, {_BLOCK}) AS {_NUMBER})), s.blocks)))[0])"""


def _divided(blocks: str) -> str:
    """SQL for the text of the blocks' number divided by ``readings``, by hand: as many
    digits as matter, and a last 1 if anything remains."""
    return f"""aggregate({blocks}, named_struct('rest', cast(0 AS {_NUMBER}), 'digits', ''),
        (s, block) -> transform(array(cast(s.rest * {_BLOCK} + block AS {_NUMBER})), t -> named_struct(
            'rest', cast(t % readings AS {_NUMBER}),
            'digits', concat(s.digits, lpad(string(cast((t - t % readings) / readings AS {_NUMBER})), {SCALE}, '0'))))[0],
        s -> concat(left(s.digits, top), '.', substr(s.digits, top + 1), IF(s.rest > 0, '1', '')))"""


def with_means(stats: DataFrame) -> DataFrame:
    """``stats`` with ``mean``, the double nearest to the exact mean, and ``mean_text``, the
    exact mean rounded half-up (away from zero) to two decimals. Column ``readings`` is the
    number of values and ``totals`` maps powers to totals; without values both are null."""
    usual = F.expr("map_keys(totals) = array(0)")
    total, count = F.expr("totals[0]"), F.col("readings")
    size = F.greatest(F.abs(total), count)
    # Two whole numbers that doubles hold have the nearest quotient at once.
    unit = F.when(size < WHOLE / 10 ** SCALE, 10.0 ** SCALE) \
        .when((size < WHOLE / 1e3) & (total == F.round(total, 3)), 1e3)
    quick = F.when(usual & (count > 0), F.rint(total.cast("double") * unit) / (count * unit))
    by_hand = (count > 0) & (~usual | F.col("quick").isNull())
    half_cent = 5 * 10 ** (SCALE - 3)
    return stats.withColumn("quick", quick) \
        .withColumn("top", F.when(by_hand, F.expr("greatest(array_max(map_keys(totals)), 0) + 40"))) \
        .withColumn("sign", F.when(by_hand, F.expr(f"IF({_carried('1')}.carry < 0, -1, 1)"))) \
        .withColumn("mean", F.when(by_hand, F.col("sign") * F.expr(_divided(_carried("sign") + ".blocks")).cast("double"))
                    .otherwise(F.col("quick"))) \
        .withColumn("mean_text", F.when(count > 0, F.when(usual, mean_two_decimals(total, count).cast("string")).otherwise(
            F.regexp_replace(F.concat(F.when(F.col("sign") < 0, "-").otherwise(""), F.regexp_extract(
                F.expr(_divided(_carried("sign", half_cent) + ".blocks")), r"^0*([0-9]+\.[0-9]{2})", 1)),
                r"^-0\.00$", "0.00")))) \
        .drop("quick", "top", "sign")

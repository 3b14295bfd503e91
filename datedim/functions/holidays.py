"""US bank holiday rules and business-day predicates.

A holiday mask is an integer bit set. Bits 1 and 2 make Saturday and Sunday
non-working days; every other valid bit selects one holiday rule below. The rules
are evaluated per date as plain ``Column`` predicates, so a mask known while the
plan is built compiles to a short OR of comparisons, and a mask held in a column
(one per calendar request) is tested bit by bit in the same expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from datedim.functions.dates import col_of

SATURDAY_BIT = 1
SUNDAY_BIT = 2

# Weekday numbers as returned by Spark's weekday(): Monday 0 ... Sunday 6.
MONDAY, THURSDAY, FRIDAY = 0, 3, 4


@dataclass(frozen=True)
class DateParts:
    """The date parts every rule tests: month, day of month, weekday (Monday 0), the
    n-th occurrence of that weekday in the month, and whether it is the last one."""

    month: Column
    day: Column
    weekday: Column
    nth: Column
    is_last: Column

    @staticmethod
    def of(d: Column) -> "DateParts":
        return DateParts(
            month=F.month(d), day=F.dayofmonth(d), weekday=F.weekday(d),
            nth=F.floor((F.dayofmonth(d) + 6) / 7), is_last=F.month(F.date_add(d, 7)) != F.month(d),
        )

    @staticmethod
    def columns(d: Column, prefix: str = "_p_") -> dict[str, Column]:
        """The parts as named columns, to be added once and then referenced."""
        p = DateParts.of(d)
        return {f"{prefix}{k}": getattr(p, k) for k in ("month", "day", "weekday", "nth", "is_last")}

    @staticmethod
    def from_columns(prefix: str = "_p_") -> "DateParts":
        return DateParts(*[F.col(f"{prefix}{k}") for k in ("month", "day", "weekday", "nth", "is_last")])


@dataclass(frozen=True)
class HolidayRule:
    """One holiday rule: a fixed date (optionally only on one weekday), the n-th
    weekday of a month, or the last weekday of a month (``nth == -1``)."""

    bit: int
    name: str
    month: int
    day: int | None = None
    weekday: int | None = None
    nth: int | None = None

    def matches(self, d: Column | DateParts) -> Column:
        p = d if isinstance(d, DateParts) else DateParts.of(d)
        cond = p.month == self.month
        if self.day is not None:
            cond = cond & (p.day == self.day)
        if self.weekday is not None:
            cond = cond & (p.weekday == self.weekday)
        if self.nth is not None:
            cond = cond & (p.is_last if self.nth == -1 else p.nth == self.nth)
        return cond

# The US bank holiday rules in their matching order: the first matching rule names a
# date. Observed days (the Friday before or the Monday after a fixed holiday) carry the
# plain holiday name.
US_BANK_RULES: tuple[HolidayRule, ...] = (
    HolidayRule(4, "New Year's Day", month=1, day=1),
    HolidayRule(8, "New Year's Day", month=12, day=31, weekday=FRIDAY),
    HolidayRule(16, "New Year's Day", month=1, day=2, weekday=MONDAY),
    HolidayRule(32, "Martin Luther King Jr. Day", month=1, weekday=MONDAY, nth=3),
    HolidayRule(64, "Memorial Day", month=5, weekday=MONDAY, nth=-1),
    HolidayRule(128, "Independence Day", month=7, day=4),
    HolidayRule(256, "Independence Day", month=7, day=3, weekday=FRIDAY),
    HolidayRule(512, "Independence Day", month=7, day=5, weekday=MONDAY),
    HolidayRule(1024, "Labor Day", month=9, weekday=MONDAY, nth=1),
    HolidayRule(2048, "Thanksgiving Day", month=11, weekday=THURSDAY, nth=4),
    HolidayRule(8192, "Christmas", month=12, day=25),
    HolidayRule(16384, "Christmas", month=12, day=24, weekday=FRIDAY),
    HolidayRule(32768, "Christmas", month=12, day=26, weekday=MONDAY),
    HolidayRule(33554432, "Veterans Day", month=11, day=11),
    HolidayRule(67108864, "Veterans Day", month=11, day=10, weekday=FRIDAY),
    HolidayRule(134217728, "Veterans Day", month=11, day=12, weekday=MONDAY),
    HolidayRule(8388608, "Presidents Day", month=2, weekday=MONDAY, nth=3),
    HolidayRule(16777216, "Columbus Day", month=10, weekday=MONDAY, nth=2),
)

RULE_BITS = sum(r.bit for r in US_BANK_RULES)
WEEKEND_BITS = SATURDAY_BIT | SUNDAY_BIT
VALID_BITS = RULE_BITS | WEEKEND_BITS

# Every US bank rule plus both weekend days.
US_BANK = VALID_BITS  # 260108287
# US bank rules without July 4 itself (its observed days stay), weekends included.
US_BANK_WITHOUT_JULY_4 = VALID_BITS & ~128  # 260108159
# The holiday rules only, no weekend bits.
US_BANK_HOLIDAYS_ONLY = RULE_BITS  # 260108156


def check_mask(mask: int) -> int:
    """Return ``mask`` if every set bit is a weekend or rule bit, else raise."""
    if mask is None:
        raise ValueError("holiday mask is missing")
    if mask < 0 or mask & ~VALID_BITS:
        raise ValueError(f"holiday mask {mask} sets bits outside {VALID_BITS}")
    return mask


def mask_is_valid(mask: Column | str) -> Column:
    """Column form of :func:`check_mask`: not negative, no unknown bit."""
    m = col_of(mask).cast("bigint")
    return (m >= 0) & (F.bitwise_not(F.lit(VALID_BITS).cast("bigint")).bitwiseAND(m) == 0)


def rules_for(mask: int) -> list[HolidayRule]:
    check_mask(mask)
    return [r for r in US_BANK_RULES if mask & r.bit]


def _bit_set(mask: Column, bit: int) -> Column:
    return mask.cast("bigint").bitwiseAND(F.lit(bit).cast("bigint")) != 0


def _selected(mask: int | Column, d: Column | DateParts) -> list[tuple[HolidayRule, Column]]:
    """(rule, predicate) pairs for the rules a mask selects, in matching order."""
    if isinstance(mask, int):
        return [(r, r.matches(d)) for r in rules_for(mask)]
    return [(r, _bit_set(mask, r.bit) & r.matches(d)) for r in US_BANK_RULES]


def holiday_name(c: Column | str, mask: int | Column = US_BANK, parts: DateParts | None = None) -> Column:
    """Name of the first selected rule matching the date, else NULL."""
    pairs = _selected(mask, parts if parts is not None else col_of(c))
    if not pairs:
        return F.lit(None).cast("string")
    expr = None
    for rule, pred in pairs:
        expr = F.when(pred, F.lit(rule.name)) if expr is None else expr.when(pred, F.lit(rule.name))
    return expr


def is_holiday(c: Column | str, mask: int | Column = US_BANK, parts: DateParts | None = None) -> Column:
    """True when a selected holiday rule matches the date, weekend or not; NULL for a
    NULL date. The weekend bits play no part: an ordinary Saturday is not a holiday.
    One chain of rule tests serves both this flag and :func:`holiday_name`."""
    d = col_of(c)
    return F.when(d.isNotNull(), holiday_name(d, mask, parts).isNotNull())


def matching_rules(c: Column | str, mask: int | Column = US_BANK) -> Column:
    """Array of ``struct(rule_bit, holiday_name)`` for every selected rule matching the
    date, in matching order; empty when none matches."""
    d = col_of(c)
    pairs = _selected(mask, d)
    if not pairs:
        return F.array().cast("array<struct<rule_bit:bigint,holiday_name:string>>")
    return F.array_compact(F.array(*[
        F.when(p, F.struct(F.lit(r.bit).cast("bigint").alias("rule_bit"), F.lit(r.name).alias("holiday_name")))
        for r, p in pairs
    ]))


def is_non_working_weekend(c: Column | str, mask: int | Column = US_BANK) -> Column:
    """True when the mask makes this Saturday or Sunday a non-working day."""
    d = col_of(c)
    wd = F.weekday(d)
    if isinstance(mask, int):
        check_mask(mask)
        cond = F.lit(False)
        if mask & SATURDAY_BIT:
            cond = cond | (wd == 5)
        if mask & SUNDAY_BIT:
            cond = cond | (wd == 6)
        return F.when(d.isNotNull(), cond)
    return ((wd == 5) & _bit_set(mask, SATURDAY_BIT)) | ((wd == 6) & _bit_set(mask, SUNDAY_BIT))


def is_business_day(c: Column | str, mask: int | Column = US_BANK, parts: DateParts | None = None) -> Column:
    """Neither a non-working weekend day nor a holiday under ``mask``; NULL for NULL."""
    return ~(is_non_working_weekend(c, mask) | is_holiday(c, mask, parts))


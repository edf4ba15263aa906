"""Cleaning dataflows: the production cleaning and its variants.

Every flow is one lazy plan over the feed. The row rules fuse into a single
scan stage; only numbering and repeated-row removal shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaseline import settings
from leaseline.functions import text_to_double
from leaseline.operators.cleaning import (
    cast_numeric,
    display_case,
    drop_rename,
    fill_blank,
    fill_null,
    filter_allowed,
    filter_required,
    filter_upper_bounds,
    map_state_aliases,
    normalize_text,
    parse_price,
    select_rename,
)
from leaseline.operators.dedup import drop_duplicates
from leaseline.operators.ordering import assign_ordered_id

# The feed column that stands for file order; it is unique and never NULL.
POSITION = "source_row"


def standardise_rows(
    feed: DataFrame,
    aliases: DataFrame | None = None,
    *,
    price_mode: str = "first_digits",
    keep: tuple[str, ...] = (POSITION,),
) -> DataFrame:
    """The per-line rules of production cleaning, before any line is removed.

    Selects and renames the thirteen advert columns, trims and re-cases text,
    recodes states through ``aliases`` if given, fills blank
    amenities, parses the price and converts counts and coordinates.
    Columns in ``keep`` (the file position by default) ride along in front.
    """
    rows = select_rename(feed, keep=tuple(c for c in keep if c in feed.columns))
    rows = normalize_text(rows)
    if aliases is not None:
        rows = map_state_aliases(rows, aliases)
    rows = fill_blank(rows)
    rows = parse_price(rows, mode=price_mode)
    return cast_numeric(rows)


def accepted_rows(rows: DataFrame) -> DataFrame:
    """Production filters in order: accepted type, room limits, required fields; then display case."""
    rows = filter_allowed(rows)
    rows = filter_upper_bounds(rows)
    rows = filter_required(rows)
    return display_case(rows)


def accepted() -> Column:
    """The production filters as one condition over standardised rows (NULL counts as failing).

    Built from the same settings as :func:`accepted_rows`: accepted types,
    room limits and required columns.
    """
    condition = F.col("property_type").isin(list(settings.ACCEPTED_PROPERTY_TYPES))
    for c, limit in settings.ROOM_LIMITS.items():
        condition = condition & (F.col(c) <= limit)
    for c in settings.REQUIRED_COLUMNS:
        condition = condition & F.col(c).isNotNull()
    return F.coalesce(condition, F.lit(False))


def clean_rows(
    feed: DataFrame,
    aliases: DataFrame | None = None,
    *,
    price_mode: str = "first_digits",
    keep: tuple[str, ...] = (POSITION,),
) -> DataFrame:
    """Surviving feed lines with clean values but no listing id (ids rank the whole table)."""
    return accepted_rows(standardise_rows(feed, aliases, price_mode=price_mode, keep=keep))


RANGE_KEYS = 10  # state to parking_spaces


def _listing_order() -> list[str]:
    """State, suburb, type and price, then the other clean columns in output order."""
    return list(settings.LISTING_ORDER) + [c for c in settings.CLEAN_VALUE_COLUMNS if c not in settings.LISTING_ORDER]


def number_listings(rows: DataFrame, name: str = "listing_id", tiebreak: str | None = POSITION) -> DataFrame:
    """Number clean rows 1..N by state, suburb, type and price, then the other clean columns.

    ``tiebreak`` (a unique column such as the file position) ends the order
    so that a large group of identical rows can still be split across tasks;
    identical rows are interchangeable, so it does not change the result.
    """
    order = _listing_order()
    if tiebreak and tiebreak in rows.columns:
        order.append(tiebreak)
    # The first ten keys tell nearly all listings apart; long descriptions stay out of the range sample.
    numbered = assign_ordered_id(rows, order, name, label="listing_id", range_keys=RANGE_KEYS)
    return numbered.select(name, *settings.CLEAN_VALUE_COLUMNS)


def clean_listings(feed: DataFrame, aliases: DataFrame | None = None, *, price_mode: str = "first_digits") -> DataFrame:
    """Production cleaning: typed, filtered, normalised listings with ordered ids 1..N.

    Repeated lines stay. With ``aliases`` (alias, state_code) state spellings
    are recoded to codes before filtering, so ids follow the recoded states.
    """
    return number_listings(clean_rows(feed, aliases, price_mode=price_mode))


def dedup_clean_listings(feed: DataFrame, aliases: DataFrame | None = None) -> DataFrame:
    """Production cleaning, then one row per group of identical listings, keeping the group's smallest id.

    Ids come from the numbering of :func:`clean_listings` (so they have gaps);
    the grouping is partial, so a group of copies holding a large share of the
    feed is reduced to one row per task before it is shuffled. Counting copies
    first and sorting only distinct listings would shuffle the wide rows a
    third time (for the running total), which costs more unless most lines
    are copies.
    """
    return drop_duplicates(clean_listings(feed, aliases), id_column="listing_id")


# Names used for removal reasons where they differ from the column name.
_REASON_NAMES = {"price_aud": "price"}


def _removal_rules() -> list[tuple[str, Column]]:
    """Removal rules in the order cleaning applies them: (reason, condition that removes the line)."""
    rules = [("property_type", ~F.coalesce(F.col("property_type").isin(list(settings.ACCEPTED_PROPERTY_TYPES)), F.lit(False)))]
    rules += [(c, ~F.coalesce(F.col(c) <= limit, F.lit(False))) for c, limit in settings.ROOM_LIMITS.items()]
    rules += [
        (_REASON_NAMES.get(c, c), F.col(c).isNull()) for c in settings.REQUIRED_COLUMNS if c != "property_type"
    ]
    return rules


def removal_reasons(feed: DataFrame) -> DataFrame:
    """Count feed lines by the first cleaning rule that removes them, or ``kept``.

    One scan, one partially aggregated shuffle of at most seven groups per task.
    """
    rows = standardise_rows(feed, keep=())
    reason = None
    for name, removed in _removal_rules():
        reason = F.when(removed, F.lit(name)) if reason is None else reason.when(removed, F.lit(name))
    reason = reason.otherwise(F.lit("kept"))
    return rows.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("lines"))


def _experiment_base(feed: DataFrame) -> DataFrame:
    """Position, the fifteen advert columns as text, title/locality dropped, three renames, NULL amenities filled."""
    adverts = feed.select(POSITION, *settings.FEED_ADVERT_COLUMNS)
    return fill_null(drop_rename(adverts))


def _number_survivors(feed: DataFrame, survivors: DataFrame) -> DataFrame:
    """Collapse repeated rows to their first line, then give it its file-order position.

    Positions are ranks among *all* feed lines (given before filtering), and
    the smallest position of a group is that of its smallest file position,
    so groups are collapsed first and only the narrow position column of the
    whole feed is sorted.
    """
    value_columns = [c for c in survivors.columns if c != POSITION]
    firsts = drop_duplicates(survivors, id_column=POSITION)
    positions = assign_ordered_id(feed.select(POSITION), [POSITION], "listing_id", label="position")
    return firsts.join(positions, POSITION, "inner").select("listing_id", *value_columns)


def clean_minimal(feed: DataFrame) -> DataFrame:
    """First experimental cleaning: positions, drop and rename, fill NULL amenities,
    require a price (text, unparsed) and keep one row per group of repeated rows."""
    rows = _experiment_base(feed).filter(F.col("price_aud").isNotNull())
    return _number_survivors(feed, rows)


def clean_semantic(feed: DataFrame) -> DataFrame:
    """Second experimental cleaning: as the first, but NULL prices stay and instead the
    raw type must equal an accepted type exactly, and rooms read as numbers (untruncated)
    must be within the limits. Repeats are removed after filtering; values stay text."""
    rows = _experiment_base(feed)
    rows = filter_allowed(rows)
    limits = settings.ROOM_LIMITS
    rows = rows.filter(
        (text_to_double("bedrooms") <= limits["bedrooms"])
        & (text_to_double("parking_spaces") <= limits["parking_spaces"])
    )
    return _number_survivors(feed, rows)

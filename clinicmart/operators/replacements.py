"""Apply long, ordered lists of substring replacements, where each entry operates on the output of earlier ones.

Scanning the whole list for every value costs O(values * entries). Instead, entries are indexed by a hash of their
search text, and each value probes the index with its substrings to find the next applicable entry. The cost per
value depends on the number of replacements applied, not on the length of the list.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    array_repeat,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    get,
    isnotnull,
    lit,
    pmod,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from clinicmart.functions.columns import is_true, bind_once
from clinicmart.functions.text import byte_ngrams, replace_text
from clinicmart.operators.joins import skew_join
from clinicmart.sources.scratch import Snapshot
from clinicmart.sources.sizing import (
    broadcast_if_small,
    fits_broadcast,
    snapshot_with_size,
)

_STEP_GROWTH_FACTOR = 8


def replace_in_order(
    df: DataFrame, input_col: str, entries: DataFrame, output_col: str
) -> DataFrame:
    """Build a lookup table mapping each distinct ``input_col`` value that matches an entry to its replaced text.

    Entries are applied in order of their unique ``position``. Each replaces every case-insensitive match of ``old``
    with ``new``, exactly like ``replace_many``. Entries with a null or empty ``old`` or a null ``new`` are skipped.

    If the index can be broadcast, it is probed within each row, and each pass runs eight times as many steps as
    the previous one. A larger index is joined instead, at one step per pass.
    """
    old_bytes = upper("old").cast("binary")
    valid_entries = entries.filter((F.length("old") > 0) & isnotnull("new"))
    keyed = valid_entries.select(
        col("position").cast("bigint"), "old", "new", xxhash64(old_bytes).alias("key")
    )
    index = snapshot_with_size(keyed, lengths=collect_set(F.length(old_bytes)))

    initial_state = _build_state(col("value"), lit(None), lit(False))
    values = (
        df.select(col(input_col).alias("value"))
        .dropna()
        .distinct()
        .withColumn("state", initial_state)
    )
    current = snapshot_with_size(values, unfinished=count("*"))
    max_steps = 1
    while current.totals["unfinished"]:
        previous = current
        values = current.rows
        max_steps = max_steps * _STEP_GROWTH_FACTOR
        updated = (
            _replace_within_rows(values, index, max_steps)
            if fits_broadcast(index)
            else _replace_next_by_join(values, index)
        )
        matched_states = F.filter(
            array("state"), lambda state: state["position"].isNotNull()
        )
        updated = updated.select("value", explode(matched_states).alias("state"))
        current = snapshot_with_size(updated, unfinished=count_if(~col("state.done")))
        previous.release()
    index.release()
    return (
        broadcast_if_small(current)
        .select("value", "state.text")
        .toDF(input_col, output_col)
    )


def _replace_within_rows(
    values: DataFrame, index: Snapshot, max_steps: int
) -> DataFrame:
    """Apply up to ``max_steps`` replacements to each value using an in-memory hash table.

    ``values`` must be read directly from files: after an aggregation, Spark would copy the table into every row.
    """
    slot_count = 2 * index.totals["rows"] + 1

    def get_slot(key: Column) -> Column:
        return pmod(key, lit(slot_count)).cast("int")

    entries = index.rows.select(
        get_slot(col("key")).alias("slot"), struct("*").alias("entry")
    )
    all_slots = entries.unionByName(
        values.sparkSession.range(slot_count).toDF("slot"), allowMissingColumns=True
    )
    entries_by_slot = (
        all_slots.coalesce(1)
        .groupBy("slot")
        .agg(collect_list("entry").alias("entries"))
    )
    hash_table = entries_by_slot.agg(
        array_sort(collect_list(struct("slot", "entries")))["entries"]
    ).scalar()

    def make_step_fn(table: Column) -> Callable[[Column, Column], Column]:
        def apply_next_entry(state: Column, _: Column) -> Column:
            def find_pending_entries(key: Column) -> Column:
                return F.filter(
                    get(table, get_slot(key)),
                    lambda entry: (entry.key == key) & _is_pending_entry(entry, state),
                )

            next_entry = array_min(
                flatten(transform(_substring_keys(state, index), find_pending_entries))
            )
            return when(state["done"], state).otherwise(
                bind_once(next_entry, lambda entry: _apply_entry(entry, state))
            )

        return apply_next_entry

    steps = array_repeat(lit(0), when(col("state.done"), 0).otherwise(max_steps))
    new_state = bind_once(
        col("table"), lambda table: aggregate(steps, "state", make_step_fn(table))
    )
    return values.withColumn("table", hash_table).select(
        "value", new_state.alias("state")
    )


def _replace_next_by_join(values: DataFrame, index: Snapshot) -> DataFrame:
    state, entry = col("state"), col("entry")
    probes = values.filter(~state["done"]).withColumn(
        "key", explode(array_distinct(_substring_keys(state, index)))
    )
    entries = broadcast_if_small(index).select("key", struct("*").alias("entry"))
    pending_entries = skew_join(
        probes, entries, ["key"], where=_is_pending_entry(entry, state)
    )
    next_entries = pending_entries.groupBy("value").agg(F.min(entry).alias("entry"))
    return values.join(next_entries, "value", "left").select(
        "value", _apply_entry(entry, state).alias("state")
    )


def _build_state(text: Column, position: Column, done: Column) -> Column:
    """Build a struct of the current text, the last applied entry's position, and whether no later entry applies."""
    return struct(text, position, done).cast(
        "struct<text: string, position: bigint, done: boolean>"
    )


def _substring_keys(state: Column, index: Snapshot) -> Column:
    """Hash the text's substrings into keys covering all matching entries. False positives only cost a no-op step."""
    lengths = lit(sorted(index.totals["lengths"])).cast("array<int>")
    substrings = flatten(
        transform(lengths, lambda length: byte_ngrams(upper(state["text"]), length))
    )
    return transform(substrings, lambda substring: xxhash64(substring))


def _is_pending_entry(entry: Column, state: Column) -> Column:
    return ~is_true(entry["position"] <= state["position"])


def _apply_entry(entry: Column, state: Column) -> Column:
    text = coalesce(
        replace_text(state["text"], entry["old"], entry["new"]), state["text"]
    )
    return _build_state(
        text, coalesce(entry["position"], state["position"]), entry.isNull()
    )

"""Diffable document fingerprints: invertible Bloom lookup tables (IBLTs) of paragraph digests.

Each distinct paragraph is added to one cell in each of three rows. Subtracting two tables cancels
the shared paragraphs, and peeling cells that hold a single digest recovers the others (Goodrich and
Mitzenmacher, 2011; Eppstein et al., 2011). Tables are sparse, so the empty cells of a wide table
take no space. The implementation uses only column expressions, with no shuffles or Python UDFs.

A paragraph is a non-blank line with surrounding whitespace trimmed. Paragraph order and duplicates
are ignored. Null text is treated as empty and has no paragraphs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from starmart.llm.arrays import index_range, let
from starmart.llm.corpus import text_or_empty

# Three rows of 16 cells can usually decode a difference of up to 25 paragraphs.
DEFAULT_TABLE_WIDTH = 16

_NUM_HASHES = 3
_WIDTH_GROWTH_FACTOR = 4
_MAX_TABLE_WIDTH = 1 << 40
_PEELING_PASSES = 48

_CELL_FIELDS = ("cell", "count", "digest", "check")
_PEELED_SCHEMA = "array<struct<digest: bigint, count: bigint>>"
_DIFFERENCE_SCHEMA = (
    "struct<removed: array<long>, added: array<long>, likeness: double, width: long>"
)


def paragraph_digests(text: Column | str) -> Column:
    """Return the distinct 64-bit digests of a text's paragraphs."""
    paragraphs = regexp_extract_all(text_or_empty(text), lit(r"\S(?:[^\n]*\S)?"), 0)
    return array_distinct(transform(paragraphs, lambda paragraph: xxhash64(paragraph)))


def fingerprint(text: Column | str, width: int = DEFAULT_TABLE_WIDTH) -> Column:
    """Serialize a text's IBLT to a string. ``width`` bounds its size regardless of text length.

    The format is the width, then ``cell:count:digests:checks`` in hex for each non-empty cell.
    """
    cells = transform(
        _build_iblt(paragraph_digests(text), lit(width)),
        lambda cell: concat_ws(":", *(F.hex(cell[name]) for name in _CELL_FIELDS)),
    )
    return concat_ws(",", lit(str(width)), cells)


def compare_fingerprints(
    df: DataFrame, old_col: str, new_col: str, output_col: str = "change"
) -> DataFrame:
    """Diff two columns of stored fingerprints like ``compare_versions``, without needing the texts.

    The result is null if either is null, their widths differ, or they are too narrow to decode.
    """
    old_width, new_width = (
        substring_index(column, ",", 1).cast("bigint") for column in (old_col, new_col)
    )
    diff = _decode_difference(
        _parse_fingerprint(old_col), _parse_fingerprint(new_col), old_width
    )
    return df.withColumn(output_col, when(old_width == new_width, diff))


def compare_versions(
    df: DataFrame,
    old_col: str,
    new_col: str,
    output_col: str = "change",
    width: int = DEFAULT_TABLE_WIDTH,
) -> DataFrame:
    """Diff two text columns by subtracting their IBLTs, retrying with wider ones if decoding fails.

    Sets ``output_col`` to a struct with the sorted digests of ``removed`` and ``added`` paragraphs,
    ``likeness`` (Jaccard similarity of the paragraph sets, 1 for two empty texts) and the ``width``
    that decoded. Rows are processed independently, even duplicates, and other columns are unchanged.
    """
    widths = [width]
    while widths[-1] < _MAX_TABLE_WIDTH:
        widths.append(widths[-1] * _WIDTH_GROWTH_FACTOR)

    def decode_with_retries(digests: Column) -> Column:
        def try_decode(acc: Column, table_width: Column) -> Column:
            tables = (_build_iblt(digests[side], table_width) for side in (0, 1))
            return coalesce(acc, _decode_difference(*tables, table_width))

        return aggregate(lit(widths), lit(None).cast(_DIFFERENCE_SCHEMA), try_decode)

    digest_sets = array(paragraph_digests(old_col), paragraph_digests(new_col))
    return df.withColumn(output_col, let(digest_sets, decode_with_retries))


def _cell_struct(*values: Column) -> Column:
    return struct(
        *(value.cast("bigint").alias(name) for name, value in zip(_CELL_FIELDS, values))
    )


def _parse_fingerprint(serialized: Column | str) -> Column:
    parts = regexp_extract_all(serialized, lit(",([^,]+)"))
    return transform(
        transform(parts, lambda part: split(part, ":")),
        lambda fields: _cell_struct(
            *(conv(fields[index], 16, -10) for index in range(len(_CELL_FIELDS)))
        ),
    )


def _cell_entries(digest: Column, count: Column, width: Column) -> Column:
    """Return the cell entries for a digest, one per IBLT row."""
    indices = (
        row * width + pmod(xxhash64(digest, lit(row)), width)
        for row in range(_NUM_HASHES)
    )
    return array(
        *(_cell_struct(index, count, digest, xxhash64(digest)) for index in indices)
    )


def _build_iblt(digests: Column, width: Column) -> Column:
    return _sum_by_cell(
        flatten(transform(digests, lambda digest: _cell_entries(digest, lit(1), width)))
    )


def _sum_by_cell(entries: Column) -> Column:
    """Aggregate entries by cell, dropping cells that cancel to zero."""

    def merge_entry(acc: Column, entry: Column) -> Column:
        xor_sums = (acc[name].bitwiseXOR(entry[name]) for name in ("digest", "check"))
        return _cell_struct(acc["cell"], acc["count"] + entry["count"], *xor_sums)

    def aggregate_cells(sorted_entries: Column) -> Column:
        def sum_range(start: Column, end: Column) -> Column:
            rest = F.slice(
                sorted_entries,
                start + 2,
                coalesce(end, size(sorted_entries)) - start - 1,
            )
            return aggregate(rest, sorted_entries[start], merge_entry)

        group_starts = F.filter(
            index_range(size(sorted_entries)),
            lambda i: ~get(sorted_entries, i - 1)["cell"].eqNullSafe(
                sorted_entries[i]["cell"]
            ),
        )
        return let(
            group_starts,
            lambda starts: zip_with(
                starts, F.slice(starts, 2, size(starts)), sum_range
            ),
        )

    cells = let(sort_array(entries), aggregate_cells)
    return F.filter(cells, lambda cell: (cell["count"] != 0) | (cell["check"] != 0))


def _decode_difference(old_table: Column, new_table: Column, width: Column) -> Column:
    """Subtract two IBLTs and decode the difference, returning null if cells remain unpeeled."""
    negated = transform(
        new_table,
        lambda cell: _cell_struct(
            cell["cell"], -cell["count"], cell["digest"], cell["check"]
        ),
    )

    def decode(cells: Column) -> Column:
        old_size = (
            aggregate(cells["count"], lit(0).cast("bigint"), lambda a, b: a + b)
            / _NUM_HASHES
        )
        peeled = _peel_iblt(_sum_by_cell(concat(cells, negated)), width)
        return let(
            peeled,
            lambda entries: when(entries.isNotNull(), build_diff(entries, old_size)),
        )

    def build_diff(entries: Column, old_size: Column) -> Column:
        removed = F.filter(entries, lambda entry: entry["count"] > 0)["digest"]
        added = F.filter(entries, lambda entry: entry["count"] < 0)["digest"]
        similarity = try_divide(old_size - size(removed), old_size + size(added))
        values = (
            sort_array(removed),
            sort_array(added),
            coalesce(similarity, lit(1.0)),
            width,
        )
        return struct(*values).cast(_DIFFERENCE_SCHEMA)

    return let(old_table, decode)


def _peel_iblt(table: Column, width: Column) -> Column:
    """Return the ``digest`` and signed ``count`` of every IBLT entry, or null if peeling fails."""

    def build_state(cells: Column, decoded: Column) -> Column:
        pure_cells = F.filter(cells, _is_pure_cell)
        pure = transform(pure_cells, lambda cell: struct(cell["digest"], cell["count"]))
        return struct(
            cells.alias("cells"),
            _deduplicate_structs(pure.cast(_PEELED_SCHEMA)).alias("pure"),
            decoded.alias("found"),
        )

    def peel(state: Column, _: Column) -> Column:
        pure = state["pure"]
        decoded = concat(state["found"], state["pure"])
        negated = transform(
            pure, lambda entry: _cell_entries(entry["digest"], -entry["count"], width)
        )
        remaining = _sum_by_cell(concat(state["cells"], flatten(negated)))
        return when(size(pure) == 0, state).otherwise(
            let(remaining, lambda c: build_state(c, decoded))
        )

    return aggregate(
        sequence(lit(1), lit(_PEELING_PASSES)),
        let(table, lambda cells: build_state(cells, array().cast(_PEELED_SCHEMA))),
        peel,
        lambda state: when(size(state["cells"]) == 0, state["found"]),
    )


def _is_pure_cell(cell: Column) -> Column:
    return (F.abs(cell["count"]) == 1) & (cell["check"] == xxhash64(cell["digest"]))


def _deduplicate_structs(structs: Column) -> Column:
    """Deduplicate by sorting, since ``array_distinct`` takes quadratic time on structs."""
    return let(
        sort_array(structs),
        lambda ordered: F.filter(
            ordered, lambda x, i: ~x.eqNullSafe(get(ordered, i - 1))
        ),
    )

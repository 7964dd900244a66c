"""Remove duplicate and near-duplicate lines across a corpus using only DataFrame operations.

Each line gets a MinHash signature over its character shingles. Lines that share an LSH bucket are compared by exact
Jaccard similarity, matches are clustered with union-find, and each cluster keeps its first line in corpus order.
"""

import random
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.sql import quoted, struct_of
from panelkit.llm.linking import JaccardLinker, get_candidate_nodes, star_edges
from panelkit.operators.columns import aggregate, with_sql_columns, collect_aggregates
from panelkit.storage import ScratchSpace, spool

SPLIT_LINES_EXPR = r"split(text, '\n')"
DEDUPED_TEXT_EXPR = r"coalesce(array_join(remaining, '\n'), text)"
IS_BLANK_EXPR = r"ascii(line) <= 32 AND line RLIKE '^\\s*$'"

# `place` packs the line number and the document's line count into one integer, which is cheap to aggregate.
PACKED_POSITION_EXPR = "shiftleft(bigint(line_no), 32) + n_lines"
LINE_NO = "shiftright(place, 32)"
N_LINES = "place % shiftleft(1L, 32)"

# Slicing UTF-8 scans from the start, so shingles are sliced from UTF-16, where an emoji counts as two characters.
ENCODING, CHARACTER_BYTES = "UTF-16BE", 2
MAX_HASH = (1 << 31) - 1
CANDIDATES_PER_BIN = 2.5
MIN_FILL_RATIO = 0.7
MAX_BROADCAST_NUMBERS = 2_000_000


@dataclass(frozen=True)
class LineMinHash:
    """MinHash LSH for lines. With the default bands, recall is about 98% at 80% similarity and 99.9% at 88%."""

    shingle_characters: int = 8
    percent: int = 80
    n_bands: int = 8
    band_bins: int = 4

    @property
    def n_bins(self) -> int:
        return self.n_bands * self.band_bins

    @property
    def bands(self) -> list[str]:
        """The names of the LSH bucket columns, one per band."""
        return [f"band{i}" for i in range(self.n_bands)]

    def shingle_set(self, line: Column) -> Column:
        """Return a line's distinct shingles as 64-bit hashes. A line shorter than the shingle size is one shingle."""

        def hash_shingles(encoded: Column) -> Column:
            return F.transform(
                self._starts(encoded), lambda start: self._hash_at(encoded, start)
            )

        return F.array_distinct(
            F.transform(F.array(F.encode(line, ENCODING)), hash_shingles)[0]
        )

    def signatures(
        self,
        lines: DataFrame,
        extra_aggs: Mapping[str, str] | None = None,
        thorough: bool = False,
    ) -> DataFrame:
        """Compute the `bands` columns for each distinct `node` and `line`, plus `extra_aggs` over its occurrences.

        Uses one-permutation hashing: each shingle maps to one bin, and the signature holds each bin's minimum hash.
        In a long line only low hashes are likely minima, so the rest are skipped unless `thorough` is set. A repetitive
        line has fewer distinct shingles than its length suggests and leaves many bins empty. It is flagged `is_sparse`,
        and its signature must be recomputed with `thorough`.
        """
        n_candidates = float("inf") if thorough else CANDIDATES_PER_BIN * self.n_bins
        n_shingles = F.greatest(
            F.col("n_bytes") / CHARACTER_BYTES - self.shingle_characters + 1, F.lit(1)
        )
        candidate_hashes = (
            with_sql_columns(lines, {"encoded": f"encode(line, '{ENCODING}')"})
            .withColumn("n_bytes", F.length("encoded"))
            .withColumn(
                "ceiling",
                (F.least(n_candidates / n_shingles, F.lit(1)) * MAX_HASH).cast("int"),
            )
            .withColumn("start", F.explode(self._starts(F.col("encoded"))))
            .withColumn(
                "hash",
                F.shiftrightunsigned(
                    self._hash_at(F.col("encoded"), F.col("start")), 33
                ).cast("int"),
            )
            .where("hash <= ceiling OR start = 1")
            .withColumn("bin", F.col("hash") % self.n_bins)
        )
        # The first shingle always passes the filter, so aggregating over it counts each occurrence exactly once.
        occurrence_aggs = {
            name: f"{expr} FILTER (WHERE start = 1)"
            for name, expr in (extra_aggs or {}).items()
        }
        bin_aggs = {
            f"bin{i}": f"min(hash) FILTER (WHERE bin = {i})" for i in range(self.n_bins)
        }
        min_hashes = aggregate(
            candidate_hashes, ["node", "n_bytes"], bin_aggs | occurrence_aggs
        )

        # `array_compact` also keeps this wide projection out of whole-stage codegen, where it is too large to compile.
        n_filled = F.size(F.array_compact(F.array(*bin_aggs)))
        is_sparse = (n_shingles > n_candidates) & (
            n_filled < MIN_FILL_RATIO * self.n_bins
        )
        densified_bins = [self._densified(i) for i in range(self.n_bins)]
        band_exprs = (
            f"xxhash64({i}, {', '.join(densified_bins[i :: self.n_bands])}) AS {band}"
            for i, band in enumerate(self.bands)
        )
        return min_hashes.select(
            "node",
            *occurrence_aggs,
            is_sparse.alias("is_sparse"),
            *map(F.expr, band_exprs),
        )

    def _densified(self, bin_index: int) -> str:
        """Build SQL for a bin's value, falling back to the first non-empty bin in a random order seeded per bin."""
        probe_order = random.Random(bin_index).sample(range(self.n_bins), self.n_bins)
        return f"coalesce({', '.join(f'bin{i}' for i in dict.fromkeys([bin_index, *probe_order]))})"

    def _starts(self, encoded: Column) -> Column:
        last_start = F.length(encoded) - CHARACTER_BYTES * self.shingle_characters + 1
        return F.sequence(
            F.lit(1), F.greatest(last_start, F.lit(1)), F.lit(CHARACTER_BYTES)
        )

    def _hash_at(self, encoded: Column, start: Column) -> Column:
        return F.xxhash64(
            F.substring(encoded, start, CHARACTER_BYTES * self.shingle_characters)
        )


def dedup_lines(
    documents: DataFrame, minhash: LineMinHash = LineMinHash()
) -> DataFrame:
    """Return each row's `doc_id`, its `text` with duplicate lines removed, and `n_lines_removed`.

    Lines are split on line feeds and trimmed of spaces before comparison. Each cluster keeps its first line by
    `doc_id` and then position, so duplicates within a document are removed too. Blank lines are always kept. A null
    text stays null, and a text with every line removed becomes empty. Rows that share a `doc_id` count as one document
    and keep the same lines; rows with a null `doc_id` are unchanged. Other columns are ignored.
    """
    return _with_remaining_lines(
        documents.select("doc_id", "text"), minhash
    ).selectExpr(
        "doc_id",
        f"{DEDUPED_TEXT_EXPR} AS text",
        "coalesce(array_size(lines) - array_size(remaining), 0) AS n_lines_removed",
    )


def drop_repeated_lines(
    documents: DataFrame, minhash: LineMinHash = LineMinHash()
) -> DataFrame:
    """Deduplicate lines as in `dedup_lines`, preserving all columns. Documents that become empty or blank are dropped."""
    # Pack the caller's columns into a struct to avoid name collisions with intermediate columns.
    passthrough_cols = [name for name in documents.columns if name != "text"]
    packed = documents.selectExpr(
        "doc_id", "text", f"{struct_of(map(quoted, passthrough_cols))} AS others"
    )
    is_emptied = r"coalesce(n_kept = 0 AND text RLIKE '\\S', false)"
    deduped = _with_remaining_lines(packed, minhash).where(f"NOT {is_emptied}")
    select_exprs = {name: f"others.{quoted(name)}" for name in passthrough_cols} | {
        "text": f"{DEDUPED_TEXT_EXPR} AS text"
    }
    return deduped.selectExpr(*(select_exprs[name] for name in documents.columns))


def _with_remaining_lines(documents: DataFrame, minhash: LineMinHash) -> DataFrame:
    """Add `n_kept`, `lines` (all lines) and `remaining` (kept and blank lines), or nulls if a document has no edits."""
    edits = _compute_line_edits(documents, minhash)
    n_values = collect_aggregates(edits, {"n": "coalesce(sum(2 + 2 * size(kept)), 0)"})[
        "n"
    ]
    joined = documents.join(_with_join_hint(edits, n_values), "doc_id", "left")
    remaining_expr = f"filter(lines, (line, n) -> bit_get(kept[n DIV 64], n % 64) = 1 OR {IS_BLANK_EXPR})"
    return with_sql_columns(
        with_sql_columns(
            joined, {"lines": f"if(kept IS NULL, NULL, {SPLIT_LINES_EXPR})"}
        ),
        {"remaining": remaining_expr},
    )


def _compute_line_edits(documents: DataFrame, minhash: LineMinHash) -> DataFrame:
    """Find the first line of each cluster, and return a bitmap of those lines for each document with other lines."""
    with ScratchSpace(documents.sparkSession) as scratch:
        # Partial aggregation merges exact duplicates before the signature shuffle, and no text is shuffled.
        position_aggs = {
            "doc_id": "min(doc_id)",
            "place": "min(place)",
            "last_place": "max(place)",
        }
        distinct_lines = scratch.spool(
            minhash.signatures(_explode_lines(documents), position_aggs)
        )
        sparse_keys = scratch.spool(
            distinct_lines.where("is_sparse").select("doc_id", "node")
        )
        recomputed = scratch.spool(
            minhash.signatures(_fetch_lines(documents, sparse_keys), thorough=True)
        )
        signatures = (
            distinct_lines.where("NOT is_sparse")
            .select(recomputed.columns)
            .union(recomputed)
        )
        edges = star_edges(
            signatures.withColumn("buckets", F.array(*minhash.bands)), scratch
        )

        # If all copies of a line share one position, that is also its position in the first document. Look up the rest.
        nodes = scratch.spool(get_candidate_nodes(edges))
        candidates = _with_join_hint(
            nodes.withColumn("is_candidate", F.lit(True)), nodes.count()
        )
        lines_to_fetch = distinct_lines.join(candidates, "node", "left").where(
            "is_candidate OR place != last_place"
        )
        fetched_lines = _fetch_lines(
            documents, scratch.spool(lines_to_fetch.select("doc_id", "node"))
        )
        items = scratch.spool(
            aggregate(
                fetched_lines, ["node", "doc_id", "line"], {"place": "min(place)"}
            )
        )
        contents = items.withColumnRenamed("line", "content")
        roots = JaccardLinker(minhash.percent, scratch).groups(
            edges, contents, minhash.shingle_set
        )

        clustered = items.join(roots, "node", "left").selectExpr(
            "nvl(root, node) AS root", "doc_id", "place"
        )
        first_lines = aggregate(
            scratch.spool(clustered), ["root"], {"first": "min(struct(doc_id, place))"}
        )
        resolved_lines = (
            distinct_lines.where("place = last_place")
            .join(candidates, "node", "anti")
            .select("doc_id", "place")
        )
        return spool(
            _build_kept_line_bitmaps(
                documents, resolved_lines.union(first_lines.select("first.*")), scratch
            )
        )


def _build_kept_line_bitmaps(
    documents: DataFrame, kept_lines: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return `doc_id`, `n_kept` and `kept`, a map from each 64-line block to a bitmap of the lines to keep."""
    line_bits = kept_lines.selectExpr(
        "doc_id", f"{LINE_NO} DIV 64", f"shiftleft(1L, int({LINE_NO} % 64))", N_LINES
    )
    empty_blocks = documents.where("doc_id IS NOT NULL").selectExpr(
        "doc_id", "0L AS block", "0L AS bits", "1L AS n_lines"
    )
    block_aggs = {"bits": "bit_or(bits)", "n_lines": "max(n_lines)"}
    blocks = scratch.spool(
        aggregate(
            empty_blocks.union(line_bits).repartition("doc_id"),
            ["doc_id", "block"],
            block_aggs,
        )
    )

    # `collect_list` is slow. Every document has a first block, so collect only the few overflow blocks after it.
    overflow_aggs = {
        "n_all": "max(n_lines)",
        "n_later": "sum(bit_count(bits))",
        "later": "collect_list(struct(block, bits))",
    }
    overflow_blocks = aggregate(blocks.where("block > 0"), ["doc_id"], overflow_aggs)
    output_exprs = {
        "n_kept": "bit_count(bits) + nvl(n_later, 0)",
        "kept": "map_from_entries(array_append(nvl(later, array()), struct(block, bits)))",
    }
    bitmaps = with_sql_columns(
        blocks.where("block = 0").join(overflow_blocks, "doc_id", "left"), output_exprs
    )
    return bitmaps.where("n_kept < greatest(n_lines, n_all)").select(
        "doc_id", *output_exprs
    )


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with `doc_id`, `place`, `line` and `node` (the line's hash)."""
    line_arrays = with_sql_columns(
        documents.where("doc_id IS NOT NULL"), {"lines": SPLIT_LINES_EXPR}
    )
    lines = with_sql_columns(line_arrays, {"n_lines": "size(lines)"}).selectExpr(
        "*", "posexplode_outer(lines) AS (line_no, line)"
    )
    trimmed = lines.where(f"NOT ({IS_BLANK_EXPR})").selectExpr(
        "doc_id", f"{PACKED_POSITION_EXPR} AS place", "trim(line) AS line"
    )
    return trimmed.withColumn("node", F.xxhash64("line"))


def _fetch_lines(documents: DataFrame, line_keys: DataFrame) -> DataFrame:
    """Return the `_explode_lines` rows for the given (`doc_id`, `node`) keys, splitting only matching documents."""
    join_keys = _with_join_hint(line_keys, 2 * line_keys.count())
    return _explode_lines(documents.join(join_keys, "doc_id", "semi")).join(
        join_keys, ["doc_id", "node"], "semi"
    )


def _with_join_hint(df: DataFrame, n_values: int) -> DataFrame:
    """Broadcast `df` to avoid a shuffle if it holds few enough values, else hint a shuffle hash join to avoid a sort."""
    return (
        F.broadcast(df)
        if n_values <= MAX_BROADCAST_NUMBERS
        else df.hint("shuffle_hash")
    )

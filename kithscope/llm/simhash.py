"""Near-duplicate detection with SimHash fingerprints, joined on a grid of per-segment bit counts.

Each fingerprint is split into segments, whose popcounts are its coordinates on an integer grid. Flipping
one bit moves the point by one step, so the Manhattan distance between two points is a lower bound on their
Hamming distance. Points within a given distance share a cell at most half that distance (rounded up) from
each, and only those candidate pairs are compared bitwise. Fingerprints are deduplicated before the join.
"""

import math
from collections import Counter
from itertools import combinations_with_replacement, pairwise, product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from kithscope.llm.components import label_connected_components
from kithscope.llm.corpus import doc_id_as_long, prepare_workers, text_bytes, text_key
from kithscope.plans.ranking import get_top_k_per_group
from kithscope.plans.skew import lookup_join, spread
from kithscope.plans.workspace import materialize, release

HASH_SEED = 42
TILE_POINTS = 1024
# Two bits per segment. Even among ten billion unrelated fingerprints, each collides with only about one other, and a
# large near-duplicate cluster still spans many cells. Coarser grids probe fewer cells, but each holds more points.
SEGMENTS = 32

_HASHES_PER_CHUNK = 1 << 15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text: a per-bit majority vote over the XXH64 hashes of its lower-cased word shingles."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_CHUNK].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view("<i8")[0])


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segments: int = SEGMENTS,
) -> DataFrame:
    """Return doc_id, text_key, fingerprint (as a signed long) and component_id for each row.

    Documents are connected if the Hamming distance of their fingerprints is at most `max_distance`, and
    `component_id` is the smallest doc_id in the connected component. Only A-Z are lower-cased. A text shorter
    than a shingle is treated as one shingle; a null or blank text has fingerprint zero and is matched as usual.
    Rows with a null doc_id are matched too; component_id is null only if every doc_id in the component is null.
    The number of `segments` affects performance, never the result.
    """
    fingerprints, labels = _label_fingerprints(
        docs, shingle_words, Grid(segments, max_distance)
    )
    components = labels.groupBy("label").agg(
        F.min("first.doc_id").alias("component_id")
    )
    mapping = materialize(
        lookup_join(labels, components, "label").select("fingerprint", "component_id")
    )
    release(labels)
    return lookup_join(fingerprints, mapping, "fingerprint").select(
        "doc_id", "text_key", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segments: int = SEGMENTS,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group defined by `find_near_duplicate_groups`.

    The row with the smallest doc_id is kept, nulls last. Ties on doc_id are broken by content hashes.
    """
    fingerprints, labels = _label_fingerprints(
        docs, shingle_words, Grid(segments, max_distance)
    )
    representatives = labels.groupBy("label").agg(F.min("first").alias("first"))
    keys_to_keep = materialize(
        representatives.select(
            struct("first.doc_id", "first.text_key").alias("document")
        )
    )
    release(fingerprints, labels)
    # Cast to the exact type of the materialized key so the join reuses the ranking step's shuffle of the texts.
    doc_key = struct(doc_id_as_long(), text_key()).cast(
        keys_to_keep.schema["document"].dataType
    )
    keyed = docs.select(doc_key.alias("document"), struct("*").alias("row"))
    deduped = get_top_k_per_group(
        keyed, "document", 1, xxhash64(to_json(col("row").withField("text", lit(0))))
    )
    return deduped.join(keys_to_keep, "document").select("row.*")


def _label_fingerprints(
    docs: DataFrame, shingle_words: int, grid: "Grid"
) -> tuple[DataFrame, DataFrame]:
    """Materialize the per-row fingerprints, and the first document and component label per distinct fingerprint."""

    def compute_fingerprints(batches):
        for batch in batches:
            values = [
                fingerprint(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(values, pa.int64())
            )

    prepare_workers(docs.sparkSession)
    texts = docs.select(doc_id_as_long(), text_key(), text_bytes().alias("text"))
    fingerprints = materialize(
        texts.mapInArrow(
            compute_fingerprints, "doc_id long, text_key long, fingerprint long"
        )
    )
    first_doc = F.min(
        struct(isnull("doc_id").alias("no_id"), "doc_id", "text_key")
    ).alias("first")
    distinct = materialize(fingerprints.groupBy("fingerprint").agg(first_doc))
    collisions = materialize(grid.meetings(distinct.select("fingerprint")))
    components = label_connected_components(grid.links(collisions))
    labels = materialize(
        distinct.join(
            components.toDF("fingerprint", "label"), "fingerprint", "left"
        ).withColumn("label", coalesce("label", "fingerprint"))
    )
    release(distinct, collisions, components)
    return fingerprints, labels


class Grid:
    """A grid index over per-segment fingerprint popcounts. Every value of `segments` yields the same pairs."""

    def __init__(self, segments: int, max_distance: int):
        if not 1 <= segments <= 32:
            raise ValueError("a fingerprint is cut into 1 to 32 segments")
        self.segments = segments
        self.max_distance = max_distance
        self._bounds = list(pairwise(64 * i // segments for i in range(segments + 1)))
        self._radix = math.ceil(64 / segments) + 1

    def _point(self, column: str) -> list[str]:
        return [
            f"bit_count(shiftrightunsigned(shiftleft({column}, {lo}), {64 - hi + lo}))"
            for lo, hi in self._bounds
        ]

    def _moves(self) -> Column:
        """Return (shift, steps) offsets to every cell within half of `max_distance`, for mixed-radix cell ids."""
        offsets = []
        for steps in range(math.ceil(self.max_distance / 2) + 1):
            for axes in map(
                Counter, combinations_with_replacement(range(len(self._bounds)), steps)
            ):
                strides = [length * self._radix**axis for axis, length in axes.items()]
                offsets += [
                    (sum(signed), steps)
                    for signed in product(*((stride, -stride) for stride in strides))
                ]
        structs = ", ".join(
            f"struct({shift}L AS shift, {steps} AS steps)" for shift, steps in offsets
        )
        return expr(f"array({structs})")

    def meetings(self, fingerprints: DataFrame) -> DataFrame:
        """Return (cell, fingerprint, steps, visitors) for cells probed by more than one distinct fingerprint."""
        base_cell = " + ".join(
            f"{coord} * {self._radix**axis}L"
            for axis, coord in enumerate(self._point("fingerprint"))
        )
        return (
            spread(fingerprints, "fingerprint", growth=len(self._bounds))
            .withColumn("home", expr(base_cell))
            .select("*", inline(self._moves()))
            .select((col("home") + col("shift")).alias("cell"), "fingerprint", "steps")
            .withColumn("visitors", count("*").over(Window.partitionBy("cell")))
            .filter(col("visitors") > 1)
        )

    def links(self, collisions: DataFrame, tile_points: int = TILE_POINTS) -> DataFrame:
        """Return fingerprint pairs a < b within the Hamming distance. Large cells are tiled to limit join skew."""
        num_tiles = ceil(col("visitors") / tile_points)
        tile = pmod(xxhash64("fingerprint"), num_tiles)
        all_tiles = explode(sequence(lit(0), num_tiles - 1))
        tiled = collisions.select("cell", tile, all_tiles, "fingerprint", "steps")
        left = tiled.toDF("cell", "tile_a", "tile_b", "a", "steps_a")
        right = tiled.toDF("cell", "tile_b", "tile_a", "b", "steps_b")
        manhattan = expr(
            " + ".join(
                f"abs({x} - {y})" for x, y in zip(self._point("a"), self._point("b"))
            )
        )
        total_steps = col("steps_a") + col("steps_b")
        # Require the cell to lie on a shortest path between the points, so a pair is not emitted by every shared cell.
        in_range = (
            (col("a") < col("b"))
            & (total_steps <= self.max_distance)
            & (manhattan == total_steps)
        )
        is_match = bit_count(col("a").bitwiseXOR(col("b"))) <= self.max_distance
        return (
            left.join(right, ["cell", "tile_a", "tile_b"])
            .filter(in_range & is_match)
            .select("a", "b")
            .distinct()
        )

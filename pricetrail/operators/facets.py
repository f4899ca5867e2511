"""Match product titles against the facets in a table of search requests.

A facet is a (brand, VRAM) pair of substrings that a title must both contain, ignoring case.
Requests have few distinct facets, so titles are matched once per facet rather than per request.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    explode_outer,
    flatten,
    greatest,
    length,
    lit,
    lower,
    regexp_extract_all,
    sha1,
    sort_array,
    struct,
    substring,
    to_json,
    unhex,
    when,
)

from pricetrail.functions.text import lower_or_empty
from pricetrail.plans.constants import nested_literal
from pricetrail.plans.scratch import materialize, materialize_measured
from pricetrail.plans.skew import KeyFilter, skew_join

# Up to this many of the most requested facets are inlined as literals; the rest use a join.
MAX_INLINE_FACETS = 2_000
MAX_INLINE_LENGTH = 4_096
# Length of the prefix (anchor) used as the join key. Candidates are then checked on the full text.
_ANCHOR_LENGTH = 24


def _facet_key(brand: Column, vram: Column) -> Column:
    """Encode the pair as one string, with a length prefix to prevent key collisions."""
    return concat(length(brand).cast("string"), lit(":"), brand, vram)


def with_facet(requests: DataFrame) -> DataFrame:
    """Add a ``facet`` key shared by requests with the same case-insensitive title filters."""
    return requests.withColumn("facet", _facet_key(lower("brand"), lower("vram")))


def profile() -> Column:
    """Hash a row's ``facets`` into a profile key. Rows with equal keys match the same facets."""
    return unhex(sha1(to_json("facets")))


def per_facet(matched: DataFrame) -> DataFrame:
    """Explode ``facets`` into one row per ``facet``."""
    # With a plain explode, Spark would infer a filter that evaluates the title match a second time.
    exploded = matched.withColumn("facet", explode_outer("facets")).drop("facets")
    return exploded.where(col("facet").isNotNull())


class FacetMatcher:
    """Matches product titles against the distinct facets of the given requests."""

    def __init__(self, requests: DataFrame, max_inline: int = MAX_INLINE_FACETS):
        normalized = requests.select(
            lower("brand").alias("brand"), lower("vram").alias("vram")
        )
        facet = _facet_key(col("brand"), col("vram")).alias("facet")
        facet_counts = normalized.groupBy("brand", "vram", facet).count()
        is_too_long = length("facet") > MAX_INLINE_LENGTH
        ranked = facet_counts.orderBy(is_too_long, desc("count"), "facet").limit(
            max_inline + 1
        )
        top_facets = ranked.select(
            when(~is_too_long, struct("brand", "vram", "facet"))
        ).collect()
        self._inline = [pair for (pair,) in top_facets[:max_inline] if pair]
        self._rest = None
        if len(self._inline) < len(top_facets):
            inline_keys = nested_literal(
                [pair.facet for pair in self._inline], "array<string>"
            )
            self._rest = facet_counts.drop("count").where(
                ~array_contains(inline_keys, col("facet"))
            )

    def match(self, df: DataFrame) -> DataFrame:
        """Add ``facets``, the array of all facets that a row's ``product_name`` matches."""
        matched = self._match_inline(
            df.withColumn("_title", lower_or_empty("product_name"))
        )
        if self._rest is not None:
            matched = self._match_by_join(matched)
        return matched.select(*df.columns, "facets")

    def attach(
        self,
        requests: DataFrame,
        lookup: DataFrame,
        salt_columns: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join requests to a lookup with a few rows per facet, broadcast if all facets are inlined."""
        if self._rest is not None:
            return skew_join(requests, lookup, ["facet"], salt_columns, how)
        return requests.join(broadcast(lookup), "facet", how)

    def _match_inline(self, df: DataFrame) -> DataFrame:
        sizes_by_brand = defaultdict(list)
        for brand, vram, facet in sorted(self._inline):
            sizes_by_brand[brand].append({"text": vram, "facet": facet})
        brands = nested_literal(
            [
                {"text": brand, "sizes": sizes}
                for brand, sizes in sizes_by_brand.items()
            ],
            "array<struct<text: string, sizes: array<struct<text: string, facet: string>>>>",
        )

        def filter_by_title(entries: Column) -> Column:
            return F.filter(
                entries, lambda entry: col("_title").contains(entry["text"])
            )

        candidate_sizes = flatten(filter_by_title(brands)["sizes"])
        return df.withColumn("facets", filter_by_title(candidate_sizes)["facet"])

    def _match_by_join(self, df: DataFrame) -> DataFrame:
        """Append matching non-inlined facets via a prefix join, skipping titles too short to match."""
        facet_anchors, metrics = materialize_measured(
            self._rest.select(
                struct("*").alias("pair"),
                substring("brand", 1, _ANCHOR_LENGTH).alias("brand"),
                substring("vram", 1, _ANCHOR_LENGTH).alias("vram"),
            ),
            needed=F.min(greatest(length("pair.brand"), length("pair.vram"))),
        )
        title = col("_title")
        df = materialize(df.withColumn("_digest", unhex(sha1(title))))
        eligible_titles = df.where(length(title) >= metrics["needed"])
        anchor_pairs = materialize(
            _find_title_anchors(
                eligible_titles.select("_digest", title).distinct(), facet_anchors
            )
            .withColumn("brand", explode("brand"))
            .withColumn("vram", explode("vram"))
        )
        candidates = (
            skew_join(anchor_pairs, facet_anchors, ["brand", "vram"], ["_digest"])
            .groupBy("_digest")
            .agg(sort_array(collect_list("pair")).alias("_pairs"))
        )
        verified_pairs = F.filter(
            "_pairs", lambda p: title.contains(p.brand) & title.contains(p.vram)
        )
        return skew_join(df, candidates, ["_digest"], df.columns, "left").withColumn(
            "facets", coalesce(concat("facets", verified_pairs["facet"]), "facets")
        )


def _find_title_anchors(titles: DataFrame, facet_anchors: DataFrame) -> DataFrame:
    """Return, per title, arrays of the ``brand`` and ``vram`` anchors it contains as substrings."""
    anchor_columns = ["brand", "vram"]
    anchors = facet_anchors.unpivot([], anchor_columns, "side", "piece").distinct()
    lengths = anchors.agg(collect_set(length("piece"))).first()[0]
    ngram_arrays = [
        regexp_extract_all("_title", lit(f"(?s)(?=(.{{{n}}}))")) for n in lengths
    ]
    ngrams = explode(array_distinct(concat(*ngram_arrays))).alias("piece")
    candidates = materialize(
        titles.select("_digest", ngrams).transform(KeyFilter(anchors, ["piece"]))
    )
    matches = skew_join(candidates, anchors, ["piece"], ["_digest"])
    return (
        matches.groupBy("_digest")
        .pivot("side", anchor_columns)
        .agg(collect_list("piece"))
    )

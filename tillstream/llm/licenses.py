"""Detect license notices anywhere in a text with MinHash LSH and exact containment, using only DataFrame operations.

A shingle is a word bigram, and a window is a few consecutive shingles. Windows must be small, because a notice can be
as short as three words and must still be similar to the window that contains it. Each band of a window's signature
consists of two MinHash values. Bands are joined to a broadcast index of the template windows, and each hit gives a
candidate template and start position. The candidate span is then verified by exact comparison with the template.
"""

import math
import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.documents import filter_by_row_keys, create_literal_df, text_key
from tillstream.llm.license_templates import TEMPLATES, Template
from tillstream.operators.joins import join_null_safe
from tillstream.scratch import truncate_lineage

# Size limit for the broadcast index, which has at most one row per template word and band.
MAX_INDEX_ROWS = 5_000_000

_ROW_KEY = ["doc_id", "text_key"]
_HASH_BITS = 31


def compute_min_bands(window: int, miss_probability: float) -> int:
    """Return the minimum number of LSH bands for a false negative rate of at most `miss_probability`.

    Document windows overlap by one shingle, so any two consecutive shingles share a window. The worst case is a
    template with only two shingles. A band detects it if its two MinHash values for that window come from those
    shingles, in either order. Longer templates have more chances to match, even when edited.
    """
    return math.ceil(math.log(miss_probability) / math.log(1 - 2 / window**2))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_containment: float = 0.85,
    window: int = 4,
    miss_probability: float = 1e-4,
) -> DataFrame:
    """Detect licenses by finding text spans that contain at least `min_containment` of a template's shingles.

    Matching ignores case, whitespace and punctuation. Templates need at least three words. If templates of different
    licenses match the same span, as happens with versions of one license, the best match is kept.

    Returns one row per input row: `doc_id`, `has_license`, the sorted `licenses`, and `matches`, which holds the best
    span for each template with its `license`, `containment` and zero-based word positions (`end` is exclusive).

    Null text is treated as empty and has no license. Texts are never truncated. Rows are evaluated independently,
    even if their IDs are null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    if window < 3 or not 0 < miss_probability < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "a window needs three shingles, and probability and containment must lie between 0 and 1"
        )
    n_bands = compute_min_bands(window, miss_probability)
    catalogue = _build_template_catalogue(docs, templates, n_bands)
    # Drop single-shingle bands, which would match every "of the". The false negative bound does not depend on them.
    index = (
        _compute_lsh_bands(catalogue, window, 1, n_bands)
        .where("two_shingles")
        .selectExpr("band", "template", "anchor AS shift")
    )

    texts = docs.select("doc_id", "text")
    hits = _compute_lsh_bands(_with_words(texts), window, window - 1, n_bands).join(
        F.broadcast(index), "band"
    )
    spans = hits.groupBy(*_ROW_KEY, "template", F.expr("anchor - shift AS start")).agg(
        F.expr("count(*) AS hits")
    )
    candidates = truncate_lineage(
        spans.groupBy(_ROW_KEY).agg(
            F.expr("collect_list((template, start, hits)) AS at")
        )
    )

    candidate_docs = _with_words(filter_by_row_keys(texts, candidates, "semi"))
    candidate_docs = join_null_safe(candidate_docs, candidates, _ROW_KEY).select(
        *_ROW_KEY, "at", _build_shingles().alias("shingles")
    )
    matches = _select_best_matches(
        _verify_candidates(candidate_docs, catalogue, min_containment)
    )
    result = join_null_safe(
        texts.select("doc_id", text_key().alias("text_key")), matches, _ROW_KEY, "left"
    )
    result = result.withColumn("matches", F.coalesce("matches", F.array()))
    licenses_expr = "sort_array(array_distinct(matches.license)) AS licenses"
    return result.selectExpr(
        "doc_id", "size(matches) > 0 AS has_license", licenses_expr, "matches"
    )


def _extract_words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)


def _with_words(texts: DataFrame) -> DataFrame:
    return texts.select(
        "doc_id", text_key().alias("text_key"), _extract_words().alias("words")
    )


def _build_shingles() -> Column:
    return F.expr(
        "transform(slice(words, 2, size(words)), (word, before) -> concat(words[before], ' ', word))"
    )


def _build_template_catalogue(
    docs: DataFrame, templates: Sequence[Template], n_bands: int
) -> DataFrame:
    """Return one row per template with its ID (`template`), `license`, `words` and distinct shingles (`wanted`)."""
    rows = [
        {"template": i, "license": name, "text": text}
        for i, (name, text) in enumerate(templates)
    ]
    catalogue = create_literal_df(
        docs.sparkSession, rows, "template int, license string, text string"
    )
    catalogue = catalogue.select("template", "license", _extract_words().alias("words"))
    word_counts = [size or 0 for (size,) in catalogue.select(F.size("words")).collect()]
    if min(word_counts, default=3) < 3:
        raise ValueError("every template needs at least three words")
    if sum(word_counts) * n_bands > MAX_INDEX_ROWS:
        raise ValueError(
            f"at most {MAX_INDEX_ROWS // n_bands} words of templates fit one scan; divide them over several"
        )
    return catalogue.withColumn("wanted", F.array_distinct(_build_shingles()))


def _compute_lsh_bands(
    texts: DataFrame, window: int, stride: int, n_bands: int
) -> DataFrame:
    """Return one row per `band` of each window of `words`, with the position of its first MinHash as `anchor`.

    The rows are streamed into a join inside generated code and are never materialised. Using one band per row keeps
    the generated code small enough for the JVM to compile.
    """
    last_shingle = F.size("words") - 2
    starts = F.when(
        last_shingle > 0, F.sequence(F.lit(0), last_shingle - 1, F.lit(stride))
    )
    windows = texts.select("*", F.explode(starts).alias("start"))

    def hash_shingle(offset: int) -> Column:
        position = F.least(F.col("start") + offset, last_shingle)
        return F.shiftrightunsigned(
            F.xxhash64(F.get("words", position), F.get("words", position + 1)),
            64 - _HASH_BITS,
        )

    hash_cols = [f"shingle_{offset}" for offset in range(window)]
    windows = windows.withColumns(
        {name: hash_shingle(offset) for offset, name in enumerate(hash_cols)}
    )

    # Multiplying by an odd number permutes the hashes.
    randbits = random.Random(0).getrandbits
    multipliers = ", ".join(
        f"struct({randbits(_HASH_BITS) | 1}L, {randbits(_HASH_BITS) | 1}L)"
        for _ in range(n_bands)
    )
    band_rows = windows.selectExpr(
        "*", f"inline(array({multipliers})) AS (first, second)"
    )
    first, second = (
        [F.expr(f"{name} * {multiplier} & {2**_HASH_BITS - 1}") for name in hash_cols]
        for multiplier in ("first", "second")
    )
    min_positions = [
        F.array_position(F.array(*permuted), F.least(*permuted))
        for permuted in (first, second)
    ]
    band = F.shiftleft(F.least(*first), _HASH_BITS).bitwiseOR(F.least(*second))
    anchor = F.col("start") + min_positions[0]
    return band_rows.withColumns(
        {
            "band": band,
            "anchor": anchor,
            "two_shingles": min_positions[0] != min_positions[1],
        }
    )


def _verify_candidates(
    candidate_docs: DataFrame, catalogue: DataFrame, min_containment: float
) -> DataFrame:
    """Keep candidate spans that meet `min_containment`. Spans are padded by 20% per side to allow for insertions."""
    templates = catalogue.select(
        "template", "license", "wanted", F.size("words").alias("length")
    )
    spans = candidate_docs.select(*_ROW_KEY, "shingles", F.inline("at")).join(
        F.broadcast(templates), "template"
    )
    padded_span = "slice(shingles, int(greatest(start - length div 5, 0)) + 1, int(length - 1 + 2 * (length div 5)))"
    spans = spans.withColumn(
        "held", F.expr(f"size(array_intersect(wanted, {padded_span}))")
    )
    return spans.selectExpr(
        *_ROW_KEY,
        "template",
        "license",
        "hits",
        "held / size(wanted) AS containment",
        # Matched minus missing shingles, so a near match of a long template outranks an exact match of part of it.
        "2 * held - size(wanted) AS fit",
        "greatest(start, 0) AS start",
        "least(start + length, size(shingles) + 1) AS end",
    ).where(F.col("containment") >= min_containment)


def _select_best_matches(verified: DataFrame) -> DataFrame:
    """Collect the best match per template into each document's `matches`.

    A match is dropped if a higher-scoring match for a different license overlaps more than half of its span.
    """
    match = F.struct("start", "end", "license", "containment", "fit")
    rank = F.expr("(fit, hits, -start, -end)")
    best = verified.groupBy(*_ROW_KEY, "template").agg(
        F.max_by(match, rank).alias("match")
    )
    per_doc = best.groupBy(_ROW_KEY).agg(
        F.sort_array(F.collect_list("match")).alias("matches")
    )

    def is_best_match(current: Column) -> Column:
        def outranks(other: Column) -> Column:
            overlap = F.least(current["end"], other["end"]) - F.greatest(
                current["start"], other["start"]
            )
            low_overlap = 2 * overlap <= current["end"] - current["start"]
            return (
                (other["license"] != current["license"])
                & (other["fit"] > current["fit"])
                & ~low_overlap
            )

        return ~F.exists("matches", outranks)

    return per_doc.withColumn(
        "matches",
        F.transform(F.filter("matches", is_best_match), lambda m: m.dropFields("fit")),
    )

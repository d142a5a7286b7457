"""Detect each file's own or inherited license using only built-in Spark functions.

Passages are compared with license templates by TF-IDF cosine similarity, computed as a join on
terms. Document frequencies are counted over the licenses, so a match doesn't depend on which other
files are scanned. Each license file's license is then propagated down the directory tree.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hireledger.functions.rules import with_pushdown_barrier
from hireledger.llm.frames import materialize_parquet
from hireledger.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from hireledger.operators.skew import Lookup, salted_lookup_join
from hireledger.session import materialize

UNRECOGNISED = "NOASSERTION"
MIN_SIMILARITY = 0.7
MIN_SHARED_TERMS = 3

# Matches words and version numbers. Years are skipped, and "2.0" is tokenized as "2".
_TERM = r"\p{L}++|(?<!\d)(?<!\d\.)\d{1,2}+(?!\d)(?:\.[1-9])?"
_LICENSE_FILE = (
    r"(?i)\A(?:(?:un)?licen[cs]e|copying)(?:[-_][\w.-]*|\.(?:txt|md|rst|lesser|lib))?\z"
)
# Delimiters for blocks (such as a comment header), paragraphs within blocks, lines and sentences.
_PASSAGE_DELIMITERS = (r"\n\s*\n", r"\n[^\p{L}\p{N}]*\n", r"\n", r"[.!?]\s")
_PASSAGE_KEYS = ["file", "is_window", "passage"]
# Tolerance that prevents floating-point error in a bound from pruning a valid passage.
_EPSILON = 1e-6
# Each window is packed into one bigint for cheap deduplication: the start offset in the high
# 32 bits and the template ID in the low 32 bits.
_WINDOW_START = "int(passage >> 32)"
_WINDOW_TEMPLATE = f"int(passage & {2**32 - 1})"


def _extract_terms(text_col: str) -> Column:
    return F.regexp_extract_all(F.lower(text_col), F.lit(_TERM), 0)


def _build_postings(
    spark: SparkSession, templates: Sequence[tuple[str, str]], max_idf: float
) -> DataFrame:
    """Build an inverted index with one row per template and term.

    Columns include ``term, idf, template, license, weight, template_norm``. ``places`` lists the
    term's positions in the template, and ``length`` is the template's total term count.
    """
    template_array = F.from_json(
        F.lit(json.dumps(list(templates))), "array<array<string>>"
    )
    doc_freq = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    norm = F.sqrt(F.sum(F.pow("weight", 2)).over(Window.partitionBy("template")))
    return (
        spark.range(1, numPartitions=1)
        .select(F.posexplode(template_array).alias("template", "pair"))
        .selectExpr("template", "pair[0] AS license", "pair[1] AS text")
        .withColumn("length", F.size(_extract_terms("text")))
        .select("*", F.posexplode(_extract_terms("text")).alias("place", "term"))
        .groupBy("template", "license", "length", "term")
        .agg(F.collect_list("place").alias("places"))
        .withColumn("idf", max_idf - F.log1p(doc_freq))
        .withColumn("weight", F.expr("(1 + ln(size(places))) * idf"))
        .withColumn("template_norm", norm)
    )


def _prefix_filter_postings(postings: DataFrame, min_similarity: float) -> DataFrame:
    """Return the postings for each template's prefix terms; a match must contain at least one.

    Cosine similarity is bounded above by the norm of the template's unit vector restricted to the
    shared terms. The least selective terms can therefore be dropped, as long as their combined
    norm stays below ``min_similarity``.
    """
    by_selectivity = Window.partitionBy("template").orderBy(
        F.expr("idf * length(term)"), "term"
    )
    running_norm = F.sqrt(F.sum(F.pow("weight", 2)).over(by_selectivity)) / F.col(
        "template_norm"
    )
    return postings.withColumn("so_far", running_norm).filter(
        F.col("so_far") > min_similarity - _EPSILON
    )


def _extract_aligned_windows(
    files: DataFrame, postings: DataFrame, min_similarity: float, min_shared_terms: int
) -> DataFrame:
    """Extract template-length windows of terms as passages, aligned on shared prefix terms.

    This isolates license text regardless of surrounding content or line wrapping. Windows with too
    little overlap to match their template are pruned using the bound described in
    ``_prefix_filter_postings``.
    """
    shares_sql = (
        "map_from_entries(collect_list(struct(term, pow(weight / template_norm, 2))))"
    )
    template_weights = materialize(
        postings.groupBy("template", "length").agg(F.expr(f"{shares_sql} shares"))
    )
    offsets = F.expr(
        "flatten(collect_list(transform(places, at -> template - (bigint(at) << 32))))"
    )
    offsets_by_term = dict(
        _prefix_filter_postings(postings, min_similarity)
        .groupBy("term")
        .agg(offsets)
        .collect()
    )
    offset_map = F.from_json(
        F.lit(json.dumps(offsets_by_term)), "map<string, array<bigint>>"
    )

    def build_window_ids(term: Column, pos: Column) -> Column:
        ids = F.transform(
            offset_map[term], lambda offset: F.shiftleft(pos.cast("long"), 32) + offset
        )
        return F.when(term.isin(list(offsets_by_term)), ids).otherwise(F.array())

    tokenized = with_pushdown_barrier(files, words=_extract_terms("text")).drop("text")
    aligned = with_pushdown_barrier(
        tokenized,
        windows=F.array_distinct(F.flatten(F.transform("words", build_window_ids))),
    )
    spans = (
        aligned.selectExpr("file", "words", "explode(windows) AS passage")
        .selectExpr("*", f"{_WINDOW_START} AS start", f"{_WINDOW_TEMPLATE} AS template")
        .join(F.broadcast(template_weights), "template")
    )
    window_terms = F.expr(
        "slice(words, greatest(start, 0) + 1, length + least(start, 0))"
    )
    windows = with_pushdown_barrier(spans, terms=window_terms).drop("words")
    shared_terms = F.array_intersect(F.map_keys("shares"), "terms")
    overlap = F.aggregate(
        shared_terms, F.lit(0.0), lambda acc, term: acc + F.col("shares")[term]
    )
    return windows.filter(
        (F.size(shared_terms) >= min_shared_terms)
        & (F.sqrt(overlap) >= min_similarity - _EPSILON)
    ).selectExpr("file", "true AS is_window", "passage", "terms")


def _filter_candidate_passages(
    passages: DataFrame, postings: DataFrame, max_idf: float, min_similarity: float
) -> DataFrame:
    """Prune passages using two per-row upper bounds on cosine similarity.

    A candidate must contain a prefix term and have enough of its vector norm in the template
    vocabulary. The bound assumes the best case: in-vocabulary terms all have the vocabulary's
    highest IDF and equal frequency, and each out-of-vocabulary term occurs once. The filter
    produces no false negatives.
    """
    prefix_terms = (
        _prefix_filter_postings(postings, min_similarity)
        .selectExpr("collect_set(term)")
        .first()[0]
    )
    vocabulary, max_vocab_idf = postings.selectExpr(
        "collect_set(term)", "max(idf)"
    ).first()
    distinct_known = F.col("known_kinds")
    known_sq_norm = distinct_known * F.pow(
        (1 + F.log(F.try_divide(F.size("known"), distinct_known))) * max_vocab_idf, 2
    )
    oov_sq_norm = (F.size(F.array_distinct("terms")) - distinct_known) * max_idf**2
    candidates = passages.filter(
        F.exists("terms", lambda term: term.isin(prefix_terms))
    )
    with_known_terms = with_pushdown_barrier(
        candidates, known=F.filter("terms", lambda term: term.isin(vocabulary))
    )
    return (
        with_pushdown_barrier(
            with_known_terms, known_kinds=F.size(F.array_distinct("known"))
        )
        .filter(
            known_sq_norm
            >= (min_similarity - _EPSILON) ** 2 * (known_sq_norm + oov_sq_norm)
        )
        .select(*passages.columns)
    )


def _match_file_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]],
    min_similarity: float,
    min_shared_terms: int,
) -> DataFrame:
    """Return ``file, license, similarity`` for each file with a passage that matches a template."""
    max_idf = 1 + math.log1p(len({spdx for spdx, _ in templates}))
    postings = materialize(_build_postings(files.sparkSession, templates, max_idf))
    vocabulary = materialize(postings.select("term", "idf").distinct())
    splits = F.concat(
        F.array("text"), *(F.split("text", pattern) for pattern in _PASSAGE_DELIMITERS)
    )
    texts = files.select(
        "file", F.posexplode(F.array_distinct(splits)).alias("passage", "text")
    )
    segments = with_pushdown_barrier(texts, terms=_extract_terms("text")).withColumn(
        "is_window", F.lit(False)
    )
    windows = _extract_aligned_windows(
        files, postings, min_similarity, min_shared_terms
    )
    passages = segments.drop("text").unionByName(windows)
    term_counts = (
        _filter_candidate_passages(passages, postings, max_idf, min_similarity)
        .repartition(*_PASSAGE_KEYS)
        .select(
            *_PASSAGE_KEYS,
            F.size("terms").alias("size"),
            F.explode_outer("terms").alias("term"),
        )
        .groupBy(*_PASSAGE_KEYS, "size", "term")
        .count()
    )
    by_passage = Window.partitionBy(*_PASSAGE_KEYS)
    # Rescale the counts so that duplicate input rows do not inflate term frequencies.
    term_freq = F.col("count") * F.col("size") / F.sum("count").over(by_passage)
    vectors = (
        Lookup.counted(vocabulary, "term")
        .join(term_counts, spread="file", how="left")
        .withColumn("own", (1 + F.log(term_freq)) * F.coalesce("idf", F.lit(max_idf)))
        .withColumn("norm", F.sqrt(F.sum(F.pow("own", 2)).over(by_passage)))
    )
    cosine_sql = "round(sum(own * weight / norm / template_norm), 9) AS similarity"
    matches = (
        Lookup.counted(postings.drop("idf", "length", "places"), "term")
        .join(vectors, spread="file")
        .groupBy(*_PASSAGE_KEYS, "size", "template", "license", "template_norm")
        .agg(F.expr(cosine_sql), F.expr("count(*) AS shared"))
        .filter(
            (F.col("similarity") >= min_similarity)
            & (F.col("shared") >= min_shared_terms)
        )
    )
    # Keep a window only if its best match is the template it was aligned to.
    is_eligible_sql = f"NOT is_window OR template = {_WINDOW_TEMPLATE} AS fits"
    best_template = F.expr(
        f"max(struct(similarity, template_norm, license, {is_eligible_sql})) AS match"
    )
    best_passage_sql = "max(struct(evidence, similarity, size))"
    # Windows are trimmed to the template, which can overstate similarity. Report the best
    # non-window passage's similarity instead if that passage is at least as long.
    similarity_sql = "IF(uncut.size >= best.size, uncut, best).similarity AS similarity"
    best_license_sql = f"max(struct(license != '{ALL_RIGHTS_RESERVED}', evidence, license, similarity)) AS match"
    return (
        matches.groupBy(*_PASSAGE_KEYS, "size")
        .agg(best_template)
        .filter("match.fits")
        .select("file", "is_window", "size", "match.*")
        .withColumn("evidence", F.expr("round(similarity * template_norm, 6)"))
        .groupBy("file", "license")
        .agg(
            F.expr(f"{best_passage_sql} AS best"),
            F.expr(f"{best_passage_sql} FILTER (WHERE NOT is_window) AS uncut"),
        )
        .selectExpr("file", "license", "best.evidence", similarity_sql)
        .groupBy("file")
        .agg(F.expr(best_license_sql))
        .select("file", "match.license", "match.similarity")
    )


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return ``directory, inherited`` using the nearest license file in or above each directory."""
    rank_sql = f"struct(own.license NOT IN ('{ALL_RIGHTS_RESERVED}', '{UNRECOGNISED}'), own.similarity, own)"
    declared_licenses = (
        files.filter("is_license_file")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(F.expr(f"max({rank_sql}).own AS declared"))
    )
    ancestors = (
        files.filter("directory IS NOT NULL")
        .select("directory")
        .distinct()
        .selectExpr("directory", "explode(sequence(0, size(directory))) AS depth")
        .selectExpr("*", "slice(directory, 1, depth) AS ancestor")
    )
    joined = salted_lookup_join(
        ancestors, declared_licenses, ["ancestor"], spread="directory"
    )
    return joined.groupBy("directory").agg(
        F.expr("max_by(declared, depth) AS inherited")
    )


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
    min_shared_terms: int = MIN_SHARED_TERMS,
) -> DataFrame:
    """Detect the license for each ``doc_id, path, text`` row.

    Returns ``doc_id, path, license, similarity, license_path, basis``.

    The full text and each block, paragraph, line and sentence are treated as passages and matched
    to their most similar template. Template-length windows aligned on a template's distinctive
    terms are matched too, but if the best non-window passage with the same license is at least as
    long, its ``similarity`` is reported instead.

    Among a file's matches, a license grant takes precedence over an all-rights-reserved notice,
    and then the one with more matching license text wins. Ties go to the identifier that sorts
    last. ``basis`` is ``own`` for a file with a match, ``inherited`` if the license comes from the
    nearest ``LICENSE`` or ``COPYING`` file in or above its directory, and otherwise ``none``, with
    the other license columns null. A license file that matches no template yields ``NOASSERTION``,
    so files under an unknown license do not inherit one from a higher directory.

    Paths are split on ``/``. Null or empty text matches nothing, and a file with a null path
    inherits nothing. Duplicate rows are preserved, and each gets the same result as a single row.
    """
    keyed_files = files.selectExpr(
        "struct(doc_id, path, xxhash64(text) AS digest) AS file", "text"
    )
    matches = _match_file_licenses(
        keyed_files, templates, min_similarity, min_shared_terms
    )
    own_license_sql = f"""IF(license IS NOT NULL OR is_license_file, struct(
        coalesce(license, '{UNRECOGNISED}') AS license, similarity, path AS license_path), NULL)"""
    classified_files = materialize_parquet(
        keyed_files.drop("text")
        .join(matches, "file", "left")
        .selectExpr("file.*", "license", "similarity", "split(file.path, '/') AS parts")
        .withColumn("is_license_file", F.element_at("parts", -1).rlike(_LICENSE_FILE))
        .selectExpr(
            "doc_id",
            "path",
            "array_remove(slice(parts, 1, size(parts) - 1), '') AS directory",
            "is_license_file",
            f"{own_license_sql} AS own",
        )
    )
    directory_lookup = Lookup.counted(
        materialize_parquet(_resolve_inherited_licenses(classified_files)), "directory"
    )
    basis_sql = "CASE WHEN own IS NOT NULL THEN 'own' WHEN inherited IS NOT NULL THEN 'inherited'"
    return (
        directory_lookup.join(classified_files, spread="doc_id, path", how="left")
        .selectExpr(
            "*",
            "coalesce(own, inherited) AS verdict",
            f"{basis_sql} ELSE 'none' END AS basis",
        )
        .select("doc_id", "path", "verdict.*", "basis")
    )

"""Standardize job titles by mapping spelling variants to one canonical title.

Titles that differ only in case, spacing or punctuation are the same job. Individual words are also
corrected, but only to a much more frequent word at edit distance 1. So ``Fiyter`` becomes
``Fitter`` in every title, while ``Head Writer`` and ``Head Waiter``, both in real use, stay
distinct. Grades never merge: ``Fitter L1`` differs from ``Fitter L2``, and ``Clerk II`` from
``Clerk III``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireledger.functions.rules import with_pushdown_barrier
from hireledger.functions.text import squeezed
from hireledger.operators.frames import union_all
from hireledger.operators.one_edit import one_edit_pairs
from hireledger.operators.skew import Lookup, join_group_aggregates
from hireledger.operators.validation import validate_catalog
from hireledger.schemas import JOBS
from hireledger.session import materialize
from hireledger.sources.exports import parse_export_records
from hireledger.sources.requests import extract_table_records

TITLE_RATIO = 5
USE_RATIO = 100

_WORD_CHARS = r"\p{L}\p{M}\p{N}+#"
_TOKEN_PATTERN = f"[{_WORD_CHARS}]+|[^{_WORD_CHARS}]+"
# Standalone Roman numerals and single letters indicate a grade, as do all digits.
_GRADE_PATTERN = r"\A(?:[ivx]+|\p{L})\z"
# Short words are often one edit apart by chance. Below this length, thresholds rise quadratically.
_MIN_DISTINCTIVE_LENGTH = 4


def count_title_mentions(
    jobs: DataFrame, export_lines: DataFrame, requests: DataFrame, hires: DataFrame
) -> DataFrame:
    """Return ``title, mentions, hires`` for every title in the jobs table, exports or requests."""
    hire_counts = hires.groupBy(F.expr("job_id AS id")).agg(F.expr("count(*) AS hires"))
    stored = jobs.join(hire_counts, "id", "left").select("job", "hires")
    exported = validate_catalog(parse_export_records(export_lines, JOBS), JOBS).filter(
        "reason IS NULL"
    )
    incoming = exported.select("job").unionByName(
        extract_table_records(requests, JOBS).select("job")
    )
    return (
        stored.unionByName(incoming, allowMissingColumns=True)
        .groupBy(F.expr("job AS title"))
        .agg(F.expr("count(*) AS mentions"), F.expr("coalesce(sum(hires), 0) AS hires"))
    )


def _tokenize_sql(text_col: str) -> str:
    """Build SQL for the lowercased words of ``text_col``, or the whole value if it has none."""
    words = f"array_join(regexp_extract_all({text_col}, r'[{_WORD_CHARS}]+', 0), ' ')"
    return f"lower(coalesce(nullif({words}, ''), {text_col}))"


def _is_mixed_case(text_col: str) -> str:
    return f"{text_col} NOT IN (upper({text_col}), lower({text_col}))"


def _build_vocabulary(tokens: DataFrame) -> DataFrame:
    """Compute each word's ``usage``: distinct title count, total uses and preferred form."""
    preferred_form = f"max(struct({_is_mixed_case('form')}, uses, piece)).piece AS form"
    usage = f"struct(count(DISTINCT spelling) AS titles, sum(uses) AS uses, {preferred_form}) AS usage"
    return (
        tokens.filter(f"piece RLIKE r'[{_WORD_CHARS}]'")
        .groupBy("text")
        .agg(F.expr(usage))
    )


def _find_edit_neighbours(tokens: DataFrame, vocabulary: Lookup) -> DataFrame:
    """Return ``text, usage, near_text, near`` for each word and each term at edit distance 1.

    Terms include bigrams, to catch missing spaces. A bigram takes the frequency of its rarer word.
    """
    next_word = F.lead(F.struct("text", "usage")).over(
        Window.partitionBy("title").orderBy("at")
    )
    bigram_usage = """max(struct(least(usage.titles, next.usage.titles) AS titles,
                         least(usage.uses, next.usage.uses) AS uses,
                         usage.form || ' ' || next.usage.form AS form)) AS usage"""
    bigrams = (
        vocabulary.join(tokens, spread="title")
        .withColumn("next", next_word)
        .filter(
            f"NOT (text RLIKE r'{_GRADE_PATTERN}' OR next.text RLIKE r'{_GRADE_PATTERN}')"
        )
        .groupBy(F.expr("text || ' ' || next.text AS text"))
        .agg(F.expr(bigram_usage))
    )
    terms = materialize(
        union_all(
            vocabulary.table.filter(f"NOT text RLIKE r'{_GRADE_PATTERN}'"), bigrams
        ).selectExpr(
            "monotonically_increasing_id() AS id",
            "*",
            r"regexp_replace(text, r'\D', '') AS digits",
        )
    )
    return (
        one_edit_pairs(terms.drop("usage"), ["digits"])
        .selectExpr("stack(2, id_a, id_b, id_b, id_a) AS (id, near_id)")
        .join(terms.filter("NOT contains(text, ' ')"), "id")
        .join(
            terms.selectExpr("id AS near_id", "text AS near_text", "usage AS near"),
            "near_id",
        )
        .select("text", "usage", "near_text", "near")
    )


def _find_spelling_corrections(
    neighbours: DataFrame, title_ratio: float, use_ratio: float
) -> DataFrame:
    """Return ``text, meant`` corrections for typos, resolving chains of typos transitively."""
    min_length = "least(length(text), length(meant.form))"
    length_penalty = f"pow(greatest({_MIN_DISTINCTIVE_LENGTH} / {min_length}, 1), 2)"
    relative_titles = "meant.titles / usage.titles"
    relative_uses = "meant.uses / usage.uses"
    meets_title_ratio = f"least({relative_titles}, sqrt({relative_titles} * {relative_uses})) >= {title_ratio} * {length_penalty}"
    meets_use_ratio = (
        f"{relative_titles} >= 1 AND {relative_uses} >= {use_ratio} * {length_penalty}"
    )

    def select_best_corrections(candidates: DataFrame) -> DataFrame:
        eligible = candidates.filter(f"{meets_title_ratio} OR {meets_use_ratio}")
        return eligible.groupBy("text").agg(F.expr("max(meant) AS meant"))

    direct_candidates = neighbours.withColumnRenamed("near", "meant")
    likely_typos = select_best_corrections(direct_candidates).selectExpr(
        "text AS near_text"
    )
    corrections = [
        materialize(
            select_best_corrections(
                direct_candidates.join(likely_typos, "near_text", "left_anti")
            )
        )
    ]
    while not corrections[-1].isEmpty():
        unresolved = neighbours.join(union_all(*corrections), "text", "left_anti")
        candidates = unresolved.join(
            corrections[-1].withColumnRenamed("text", "near_text"), "near_text"
        )
        corrections.append(materialize(select_best_corrections(candidates)))
    return union_all(*corrections)


def build_title_mapping(
    mentions: DataFrame, title_ratio: float = TITLE_RATIO, use_ratio: float = USE_RATIO
) -> DataFrame:
    """Map each non-blank title from ``count_title_mentions`` to its ``standard_title``.

    ``match`` is ``standard``, ``case or spacing`` or ``misspelling``. A word can replace another
    if it appears in ``title_ratio`` times as many titles and their uses (hires and mentions)
    support that, or if it has ``use_ratio`` times the uses. Both thresholds are higher for words
    under four letters, so that ``PR`` and ``HR`` stay distinct. Both ratios must exceed 1.
    """
    tokens = materialize(
        with_pushdown_barrier(mentions, form=squeezed("title"))
        .selectExpr(
            "*",
            "hires + mentions AS uses",
            f"xxhash64({_tokenize_sql('form')}) AS spelling",
        )
        .selectExpr(
            "*",
            f"posexplode(regexp_extract_all(form, r'{_TOKEN_PATTERN}', 0)) AS (at, piece)",
        )
        .withColumn("text", F.lower("piece"))
    )
    vocabulary = Lookup.counted(materialize(_build_vocabulary(tokens)), "text")
    corrections = _find_spelling_corrections(
        materialize(_find_edit_neighbours(tokens, vocabulary)), title_ratio, use_ratio
    )
    word_lookup = Lookup(
        vocabulary.table.join(corrections, "text", "left"), ["text"], vocabulary.size
    )

    corrected_tokens = "sort_array(collect_list(struct(at, coalesce(meant.form, piece) AS piece))).piece"
    corrected_titles = (
        word_lookup.join(tokens, spread="title", how="left")
        .groupBy(*mentions.columns)
        .agg(
            F.expr(f"array_join({corrected_tokens}, '') AS mended"),
            F.expr("count(meant) = 0 AS intact"),
            F.expr("min(usage.titles) AS support"),
        )
        # The grouping key ignores extra or missing spaces, except between digits.
        .withColumn(
            "job",
            F.regexp_replace(F.expr(_tokenize_sql("mended")), r"(?<!\d) | (?!\d)", ""),
        )
    )
    rank_key = (
        f"struct(intact, support, {_is_mixed_case('mended')}, hires, mentions, mended)"
    )
    best_title = F.expr(f"max({rank_key}).mended AS best")
    has_same_words = f"{_tokenize_sql('standard_title')} = {_tokenize_sql('title')}"
    match_type = f"""CASE WHEN standard_title = title THEN 'standard'
                     WHEN {has_same_words} THEN 'case or spacing'
                     ELSE 'misspelling' END AS match"""
    return (
        join_group_aggregates(
            materialize(corrected_titles), ["job"], "title", best_title, how="left"
        )
        .withColumn("standard_title", F.coalesce("best", "mended"))
        .selectExpr("title", "standard_title", match_type, "mentions", "hires")
    )


def with_standard_titles(jobs: DataFrame, title_mapping: DataFrame) -> DataFrame:
    """Apply the output of ``build_title_mapping`` to the jobs table, for use in any report."""
    mapped = jobs.join(
        title_mapping.selectExpr("title AS job", "standard_title"), "job", "left"
    )
    return mapped.selectExpr("id", "coalesce(standard_title, job) AS job")

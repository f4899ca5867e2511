"""Detect the licences that documents declare using sentence matching.

Texts are split into sentences, and those with a legal keyword are normalised and mapped to the ids
of known licence sentences. Ordered rules then match the id sequence, as in German, Manabe and Inoue
(2010). Unrecognised legal sentences stay in the sequence, so a licence with an inserted clause is
not mistaken for the original. Detection runs in a single scan using built-in SQL functions.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from pricetrail.llm.frames import select_id_and_text
from pricetrail.llm.licence_rules import KINDS, Catalogue, Rule, common_licences
from pricetrail.plans.constants import nested_literal

UNKNOWN = "UNKNOWN"

# Single line breaks do not end a sentence, because licence headers are hard-wrapped.
_SENTENCE_END = (
    r"""[.!?](?<!\b(?:v|ver|inc|ltd|co)\.)["')]*+(?=\s)|\n[^\p{L}\p{N}\n]*+\n"""
)
# An unrecognised sentence containing one of these terms may grant or restrict rights.
_LEGAL_WORDS = (
    r"\b(?:licens|permission|redistribut|warrant|liable|software (?:shall|must|may))"
)


def _normalise_sentence(sentence: Column) -> Column:
    cleaned = trim(regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "))
    return replace(cleaned, lit("licenc"), lit("licens"))


def _has_keyword(text: Column, catalogue: Catalogue) -> Column:
    return reduce(operator.or_, map(text.contains, catalogue.keywords))


def _match_sentence_ids(sentence: Column, catalogue: Catalogue) -> Column:
    """Return the ids of the patterns that match the sentence, ordered by match position.

    There is usually one, but a choice of licences or merged lines can produce several.
    """
    matches = [
        struct(
            regexp_instr(sentence, lit(pattern)).alias("at"), lit(name).alias("name")
        )
        for name, pattern in catalogue.sentences.items()
    ]
    return sort_array(F.filter(array(*matches), lambda match: match["at"] > 0))["name"]


def _rule_pattern(rule: Rule) -> str:
    """Build a regex that matches the rule in a sequence of ids encoded as ``<ID1><ID2>``."""
    tokens = (token.partition("?") for token in rule.sentences.split())
    return "".join(f"(?:<{name}>){quantifier}" for name, quantifier, _ in tokens)


def scan_licences(docs: DataFrame, catalogue: Catalogue | None = None) -> DataFrame:
    """Return each row's sorted ``licences`` and the most restrictive ``kind`` among them.

    ``sentence_ids`` lists the detected sentences and ``unmatched`` those that no rule matched. If
    no licence is found, ``kind`` is ``unknown`` when there are unmatched sentences and ``none``
    otherwise, including for null and empty texts. Rows are scanned independently, regardless of id.
    """
    catalogue = catalogue or common_licences()
    text = col("text")
    sentences = F.filter(
        split(text, _SENTENCE_END), lambda s: _has_keyword(s, catalogue)
    )
    legal_sentences = when(
        _has_keyword(text, catalogue), transform(sentences, _normalise_sentence)
    )

    def mark_unknown(sentence: Column, ids: Column) -> Column:
        is_unknown = (size(ids) == 0) & sentence.rlike(_LEGAL_WORDS)
        return when(is_unknown, array(lit(UNKNOWN))).otherwise(ids)

    known_ids = transform(
        "legal", lambda sentence: _match_sentence_ids(sentence, catalogue)
    )
    sequence = concat(lit("<"), array_join("sentence_ids", "><"), lit(">"))
    for rule_idx, rule in enumerate(catalogue.rules):
        sequence = regexp_replace(sequence, _rule_pattern(rule), f"[{rule_idx}]")
    rules = nested_literal(
        [
            {"licence": rule.licence, "kind": KINDS.index(rule.kind)}
            for rule in catalogue.rules
        ],
        "array<struct<licence: string, kind: int>>",
    )
    rule_indices = regexp_extract_all("sequence", lit(r"\[(\d+)]")).cast("array<int>")
    matched = (
        select_id_and_text(docs)
        .withColumn("text", lower("text"))
        .withColumn("legal", coalesce(legal_sentences, array()))
        .withColumn("sentence_ids", flatten(zip_with("legal", known_ids, mark_unknown)))
        .withColumn("sequence", when(size("sentence_ids") > 0, sequence).otherwise(""))
        .withColumn("rules", transform(rule_indices, lambda i: rules[i]))
        .withColumn("unmatched", regexp_extract_all("sequence", lit(r"<(\w+)>")))
    )
    strictest_kind = get(lit(list(KINDS)), array_max("rules.kind"))
    fallback_kind = when(size("unmatched") > 0, "unknown").otherwise("none")
    return matched.select(
        "doc_id",
        sort_array(array_distinct("rules.licence")).alias("licences"),
        coalesce(strictest_kind, fallback_kind).alias("kind"),
        "sentence_ids",
        "unmatched",
    )

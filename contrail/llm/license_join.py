"""License notices in documents, by an exact set-similarity join.

A text matches a notice template if some run of its words, half as long again as
the template, holds at least a given share of the template's distinct words.
Line breaks do not matter.  Texts are dealt to overlapping blocks of words, so
that each such run lies whole in one block.  Words are ordered by how often the
whole corpus uses them, rarest first.  A block without any of a template's first
(rarest) words cannot reach the share, so blocks and templates are joined on
these prefix words only; a length and a positional filter drop more pairs before
the overlap is counted, and only then are the runs of a block looked at one by
one.  All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.pinning import pin
from ..sources.tables import read_table

#: Phrases that name a license by themselves, and the label each gives.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Customary license notices and the label of each.
TEMPLATES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software":
        "mit",
    "released under the terms of the mit license": "mit",
    "released under the mit license": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "you may not use this file except in compliance with the license": "apache-2",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "this work is licensed under a creative commons attribution noncommercial license": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "this program is free software you can redistribute it under the terms of the gnu general "
    "public license": "gpl",
    "this work is licensed under the gnu general public license version 3": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted":
        "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl-2",
    "all rights reserved": "proprietary",
}

#: What stands between words: ASCII characters but letters and digits.
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_LETTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), f"{_GAP}+"), "")


def _holds_any(text: Column, phrases: list[str]) -> Column:
    """Whether one of the lower-case ASCII ``phrases`` stands in ``text``, in any case."""
    wanted = "|".join(sorted(p.replace(" ", f"{_GAP}+") for p in phrases))
    return text.rlike(f"(?i)(?<!{_LETTER})(?:{wanted})(?!{_LETTER})")


def _run(template: str) -> int:
    """Words among which the template's words must stand; some may come between them."""
    size = len(template.split())
    return size + max(2, size // 2)


def template_prefixes(docs: DataFrame, templates: dict[str, str], share: float) -> DataFrame:
    """One row per prefix word of each template, rarest words of the corpus first.

    Columns: template (number), label, run (words among which a notice must
    stand), tokens (all distinct words in order), needed (how many of them a run
    must hold), place and token.  The row count is bounded by the words of the
    templates.
    """
    rows = [(n, label, _run(text), w) for n, (text, label) in enumerate(templates.items())
            for w in sorted(set(text.split()))]
    tokens = docs.sparkSession.createDataFrame(
        rows, "template int, label string, run int, token string")
    used = (docs.select(F.explode(_words(F.col("text"))).alias("token"), "doc_id")
            .where(F.col("token").isin(sorted({r[-1] for r in rows})))
            .groupBy("token").agg(F.count(F.lit(1)).alias("uses")))
    ordered = (tokens.join(used, "token", "left").na.fill(0, ["uses"])
               .groupBy("template", "label", "run")
               .agg(F.sort_array(F.collect_list(F.struct("uses", "token"))).alias("ranked"))
               .select("template", "label", "run", F.col("ranked.token").alias("tokens"))
               .withColumn("needed", F.ceil(F.size("tokens") * F.lit(share)).cast("int")))
    return (ordered.select("*", F.posexplode("tokens").alias("place", "token"))
            .where(F.col("place") <= F.size("tokens") - F.col("needed")))


def matching_blocks(docs: DataFrame, templates: dict[str, str] = TEMPLATES,
                    share: float = 0.9) -> DataFrame:
    """Every block with a run of words that holds ``share`` of a template's distinct words.

    Columns: doc_id, text_key (a hash of the text, which tells rows with one id
    apart), template, label, containment (of the best run).  A notice where two
    blocks overlap counts in both.  Null and empty texts have no blocks.
    """
    prefixes = template_prefixes(docs, templates, share)
    rows = prefixes.collect()
    index = docs.sparkSession.createDataFrame(rows, prefixes.schema)
    rare = sorted({r.token for r in rows})
    longest = max((r.run for r in rows), default=1)
    step = 2 * longest
    texts = pin(docs.where(_holds_any(F.col("text"), rare))
                .select("doc_id", "text", F.xxhash64("text").alias("text_key")),
                all_words=_words(F.col("text")))
    blocks = texts.select("doc_id", "text_key", F.explode(F.transform(
        F.sequence(F.lit(0), F.floor(F.size("all_words") / step).cast("int")),
        lambda n: F.slice("all_words", n * step + 1, step + longest - 1))).alias("words"))
    shared = F.array_intersect("words", F.array(*map(F.lit, rare)).cast("array<string>"))
    pairs = (blocks.select("*", F.explode(shared).alias("token"))
             .join(F.broadcast(index), "token")
             .where(F.size("words") >= F.col("needed"))
             # One pair per block and template: the one of the first shared word.  From
             # there on, enough of the template must be left.
             .where(~F.arrays_overlap("words", F.slice("tokens", F.lit(1), F.col("place"))))
             .where(F.size("tokens") - F.col("place") >= F.col("needed"))
             .where(F.size(F.array_intersect("tokens", "words")) >= F.col("needed")))
    held = F.transform("words", lambda word, at: F.size(
        F.array_intersect("tokens", F.slice("words", at + 1, F.col("run")))))
    return (pin(pairs, overlap=F.array_max(held)).where(F.col("overlap") >= F.col("needed"))
            .select("doc_id", "text_key", "template", "label",
                    (F.col("overlap") / F.size("tokens")).alias("containment")))


def _places(parts: list[str], label: str) -> Column:
    """Where ``parts`` stand one after the other in the column ``words``."""
    def stands(at: Column) -> Column:
        here = F.get("words", at) == parts[0]
        for step, part in enumerate(parts[1:], 1):
            here = here & F.coalesce(F.get("words", at + step) == part, F.lit(False))
        return here
    numbers = F.transform("words", lambda word, at: at)
    return F.transform(F.filter(numbers, stands), lambda at: F.struct(
        at.cast("long").alias("place"), F.lit(label).alias("label")))


def phrase_places(docs: DataFrame, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """doc_id, text_key, n_words, and the places (first word, from 0) and labels of phrases.

    One row per row of ``docs``.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("text_key"),
        F.size(_words(text)).cast("long").alias("n_words"),
        F.when(_holds_any(text, list(phrases)), text).alias("text"))
    rows = pin(rows, words=F.coalesce(_words(F.col("text")), F.array().cast("array<string>")))
    found = [_places(phrase.split(), label) for phrase, label in phrases.items()]
    return pin(rows, found=F.flatten(F.array(*found))).drop("text", "words")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    docs = read_table(spark, tables_dir, "documents")
    notices = (matching_blocks(docs).groupBy("doc_id", "text_key")
               .agg(F.collect_set("label").alias("noticed"), F.max("containment").alias("best")))
    base = phrase_places(docs)
    same = (base.doc_id.eqNullSafe(notices.doc_id)) & (base.text_key == notices.text_key)
    own = F.array_distinct("found.label")
    return (base.join(notices, same, "left").select(
        base.doc_id, "n_words", F.size("found").cast("long").alias("n_base"),
        F.array_min("found.place").alias("first_word"), F.array_max("found.place").alias("last_word"),
        F.array_join(F.sort_array(own), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(
            own, F.coalesce("noticed", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size("found") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score")))

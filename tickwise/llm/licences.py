"""Find the licence of every file: match its notices to templates, or inherit from the nearest directory."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored

#: Notices by which common licences are declared, with their SPDX names.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0. You may not use this file except in compliance with the License.",
    "MIT": "Released under the MIT License. Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3. This program is free software.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2. This program is free software.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted. BSD 3-Clause License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0. Creative Commons Attribution 4.0 International.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0. Creative Commons Attribution-NonCommercial 4.0 International.",
}
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"
#: Lines of other files that may declare a licence.
NOTICE_LINE = r"(?im)^.*?(?:licen[cs]|spdx|permission is hereby granted|redistribution and use|creative commons).*$"
TERM = re.compile(r"[a-z]+|[0-9]+(?:\.[0-9]+)*")


def notice_templates(spark) -> DataFrame:
    """``licence``, ``form`` and ``text`` of the notices above and of whole licence texts.

    The Affero licence is worded like the GPL 3.0 but for its name and one section, so its text is derived from that.
    """
    whole = {path.stem: path.read_text() for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))}
    whole["AGPL-3.0"] = re.sub(r"(?i)GNU(\s+)General", r"GNU\1Affero General", whole["GPL-3.0"])
    rows = [(name, form, text) for form, texts in (("notice", NOTICES), ("whole", whole)) for name, text in texts.items()]
    return spark.createDataFrame(rows, "licence string, form string, text string")


def _terms(text: str) -> dict[str, float]:
    """1 + ln(count) of each term."""
    return {term: 1 + math.log(n) for term, n in Counter(TERM.findall(text.lower())).items()}


class Templates:
    """Finds the template most similar to a text by TF-IDF cosine.

    Terms weigh 1 + ln(count), times ln(1 + templates / templates with the term); terms in no template weigh as if in
    one. Notices and whole texts are compared apart, each with the term weights of their own form, and the better match counts.
    """

    def __init__(self, rows: list[tuple[str, str, str]]):
        self.forms = []
        for form in sorted({form for _, form, _ in rows}):
            known = [(name, _terms(text)) for name, kind, text in rows if kind == form]
            spread = Counter(term for _, terms in known for term in terms)
            rarity = {term: math.log1p(len(known) / n) for term, n in spread.items()}
            places = defaultdict(list)
            for name, terms in known:
                size = math.sqrt(sum((n * rarity[term]) ** 2 for term, n in terms.items()))
                for term, n in terms.items():
                    places[term].append((name, n * rarity[term] / size))
            self.forms.append((form, rarity, math.log1p(len(known)), dict(places)))

    def best(self, text: str, least: dict[str, float]) -> tuple[float | None, str | None]:
        """Score and licence of the best match that reaches its form's ``least``; ties go to the first licence by name."""
        terms, found = _terms(text), []
        for form, rarity, unknown, places in self.forms:
            weights = {term: n * rarity.get(term, unknown) for term, n in terms.items()}
            size, dots = math.sqrt(sum(w * w for w in weights.values())), defaultdict(float)
            for term in weights.keys() & places.keys():
                for name, v in places[term]:
                    dots[name] += weights[term] * v
            found += [(-dot / size, name) for name, dot in dots.items() if dot / size >= least[form]]
        return (-min(found)[0], min(found)[1]) if found else (None, None)


def match_templates(text: Column, templates: DataFrame, least: dict[str, float]) -> Column:
    """``licence`` and ``score`` of a text's most similar template; both null if none reaches the ``least`` of its form."""
    known = Templates([tuple(row) for row in templates.select("licence", "form", "text").collect()])

    def match(texts: pd.Series) -> pd.DataFrame:
        best = {text: known.best(text, least) for text in texts.unique()}
        rows = [best[text][::-1] for text in texts]
        return pd.DataFrame(rows, columns=["licence", "score"]).astype({"score": float})

    return F.pandas_udf(match, "licence string, score double")(text)


def scan_licences(files: DataFrame, templates: DataFrame, least: float = 0.35, least_whole: float = 0.6) -> DataFrame:
    """``path``, ``licence``, ``score``, ``found`` and ``declared_in`` of every row of ``files`` (``path``, ``text``).

    ``found`` says where the licence comes from: ``file`` (a licence file's own text), ``header`` (notice lines of the file
    itself), ``inherited`` (a licence file in the nearest directory above) or ``none``. A file's own notice wins over what it
    would inherit; of several licence files in one directory the first by path counts. Null or empty texts declare
    nothing but still inherit; rows without a path inherit nothing. Repeated rows each keep their row. A notice must
    score ``least``; a whole licence text ``least_whole``, since legal texts share much of their wording.
    """
    named = F.coalesce(F.col("path").rlike(LICENCE_FILE), F.lit(False))
    notice = F.array_join(F.array_distinct(F.regexp_extract_all("text", F.lit(NOTICE_LINE), F.lit(0))), "\n")
    text = F.coalesce(F.when(named, F.col("text")).otherwise(notice), F.lit(""))
    matched = match_templates(text, templates, {"notice": least, "whole": least_whole}).alias("matched")
    own = stored(files.select("path", named.alias("is_licence"), matched), "licences").select("path", "is_licence", "matched.*")
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    declared = own.where("is_licence and licence is not null").groupBy(folder.alias("folder")).agg(
        F.min(F.struct("path", "licence", "score")).alias("up")
    )
    # Each folder that holds files looks for a licence in itself and all folders above it.
    parts = F.split("home", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    homes = own.where("path is not null").select(folder.alias("home")).distinct().select("home", F.explode(F.array_distinct(above)).alias("folder"))
    nearest = homes.join(declared, "folder").groupBy("home").agg(F.max_by("up", F.length("folder")).alias("up"))
    all_rows = own.withColumn("home", folder).join(nearest, "home", "left")
    has = F.col("licence").isNotNull()
    return all_rows.select(
        "path", F.coalesce("licence", "up.licence").alias("licence"), F.coalesce("score", "up.score").alias("score"),
        F.when(has & F.col("is_licence"), "file").when(has, "header").when(F.col("up").isNotNull(), "inherited").otherwise("none").alias("found"),
        F.when(has, F.col("path")).otherwise(F.col("up.path")).alias("declared_in"),
    )

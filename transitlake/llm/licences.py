"""Finds licence notices in documents."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.containment import find_contained, word_list

# SPDX identifiers and the notices that name the licence: short lines in common use, and the openings of the licences' own texts.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-2.0", "By contrast, the GNU General Public License is intended to guarantee your freedom to share and change free software--to make sure the software is free for all its users"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-3.0", "The GNU General Public License is a free, copyleft license for software and other kinds of works"),
    ("LGPL-2.0", "GNU Library General Public License Version 2, June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-2.1", "This license, the Lesser General Public License, applies to some specially designated software packages--typically libraries--of the Free Software Foundation"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-3.0", "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("AGPL-3.0", "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works"),
]

# The GNU licences' headers of source files, in the wordings that name the version.
GNU_LICENCES = [
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.0", "GNU Library General Public License", "2"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
]
GNU_HEADERS = [
    "under the terms of the {name} as published by the Free Software Foundation, either version {version} of the License",
    "under the terms of the {name} as published by the Free Software Foundation, either version {version}, or (at your option) any later version",
    "under the terms of the {name} version {version} as published by the Free Software Foundation",
    "under the terms of version {version} of the {name} as published by the Free Software Foundation",
]
NOTICES += [(licence, header.format(name=name, version=version)) for licence, name, version in GNU_LICENCES for header in GNU_HEADERS]

CREATIVE_COMMONS = {
    "CC-BY-4.0": "Attribution",
    "CC-BY-SA-4.0": "Attribution-ShareAlike",
    "CC-BY-NC-4.0": "Attribution-NonCommercial",
    "CC-BY-ND-4.0": "Attribution-NoDerivatives",
    "CC-BY-NC-SA-4.0": "Attribution-NonCommercial-ShareAlike",
    "CC-BY-NC-ND-4.0": "Attribution-NonCommercial-NoDerivatives",
}
NOTICES += [(licence, f"licensed under a Creative Commons {name} 4.0 International License") for licence, name in CREATIVE_COMMONS.items()]
NOTICES += [(licence, f"Creative Commons {name} 4.0 International Public License") for licence, name in CREATIVE_COMMONS.items()]

# An identifier line's expression: identifiers in brackets or not, joined by operators.
IDENTIFIER = r"[A-Za-z0-9]+(?:[.:-][A-Za-z0-9]+)*\+?"
OPERAND = rf"(?:\([ \t]*)*{IDENTIFIER}(?:[ \t]*\))*"
IDENTIFIER_LINE = rf"(?i:SPDX-License-Identifier):[ \t]*({OPERAND}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{OPERAND})*)"


def stated_identifiers(docs: DataFrame) -> DataFrame:
    """(doc_id, version, licence, containment, first_word) for each licence that an SPDX-License-Identifier line of docs names.

    Licences have the names that notices give them, so "-only", "-or-later" and
    "+" are left out; exceptions after WITH are no licences.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("version"), "text", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(IDENTIFIER_LINE), F.lit(0)))).alias("line"))
    expression = F.regexp_replace(F.regexp_extract("line", IDENTIFIER_LINE, 1), rf"[ \t]WITH[ \t]+{IDENTIFIER}", "")
    before = F.call_function("substring_index", F.col("text"), F.col("line"), F.lit(1))
    named = lines.select("doc_id", "version", F.size(word_list(before)).alias("first_word"), F.explode(F.regexp_extract_all(expression, F.lit(IDENTIFIER), F.lit(0))).alias("name"))
    named = named.where(~F.col("name").isin("AND", "OR", "NONE", "NOASSERTION")).withColumn("name", F.regexp_replace("name", r"(?i)(-only|-or-later|\+)$", ""))
    usual = F.create_map(*(F.lit(x) for licence in sorted({licence for licence, _ in NOTICES}) for x in (licence.lower(), licence)))
    return named.select("doc_id", "version", F.coalesce(usual[F.lower("name")], "name").alias("licence"), F.lit(1.0).alias("containment"), "first_word")


def find_licences(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """(doc_id, licence, containment, first_word) for each licence that a notice or an identifier line in docs (doc_id, text) names.

    first_word is the start of the text window that holds the notice. A notice
    counts if the window has at least 0.9 of its shingles, which tells versions
    of a licence apart; one that is there is missed with a probability of at
    most one in a million.
    """
    templates = docs.sparkSession.createDataFrame(notices, "item_id string, text string")
    found = find_contained(docs, templates, containment=0.9).withColumnRenamed("item_id", "licence")
    found = found.unionByName(stated_identifiers(docs))
    best = F.max_by(F.struct("containment", "first_word"), F.struct("containment", -F.col("first_word"))).alias("best")
    return found.groupBy("doc_id", "version", "licence").agg(best).select("doc_id", "licence", "best.*")


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in every document of the documents table."""
    return find_licences(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))

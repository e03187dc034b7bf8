"""Find licence notices in documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepflow.llm.passages import find_contained
from prepflow.session import read_table

#: Customary notices of public licences that are told by most of their wording: SPDX identifier and wording.
NOTICES = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]
_GNU = [
    ("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"),
    ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
]
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Notices in which every word counts, since one word or number tells a licence or version from another.
EXACT_NOTICES = [
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ("MIT", "under the MIT License"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "Mozilla Public License, v. 2.0"),
    # The second condition is followed by the disclaimer in one, by a third condition in the other.
    ("BSD-2-Clause", "other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY"),
    ("BSD-3-Clause", "may be used to endorse or promote products derived from this software without specific prior written permission. THIS SOFTWARE IS PROVIDED BY"),
    ("ISC", "with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", "with or without fee is hereby granted. THE SOFTWARE IS PROVIDED"),
    ("CC0-1.0", "CC0 1.0"),
    ("CC0-1.0", "Creative Commons Zero v1.0"),
    *[
        (name, f"GNU {kind} Public License{link} version {version}")
        for name, kind, version in _GNU
        for link in ("", " as published by the Free Software Foundation,", " as published by the Free Software Foundation, either")
    ],
    *[
        (f"CC-{code}-{version}", f"{name} {version}")
        for code, long in _CREATIVE_COMMONS.items()
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
        for name in (f"CC {code}", f"Creative Commons {long}")
    ],
]


def license_notices(spark: SparkSession) -> DataFrame:
    """The customary notices: known_id (their number), license, text, exact."""
    rows = [(*x, False) for x in NOTICES] + [(*x, True) for x in EXACT_NOTICES]
    return spark.createDataFrame([(k, *x) for k, x in enumerate(rows)], "known_id int, license string, text string, exact boolean")


def scan_licenses(docs: DataFrame, notices: DataFrame) -> DataFrame:
    """Licences whose notice stands in a document: doc_id, license, containment, first_word.

    ``notices`` has known_id (unique), license, text and exact; ``docs`` doc_id and text.
    All five-word shingles of an exact notice must stand together, of others at least 0.8;
    notices of fewer than five words must stand there whole.  Documents
    without a notice, null and empty texts give no row; a repeated notice gives one.
    """
    known = notices.select("known_id", "text", F.when(F.col("exact"), 1.0).alias("share"))
    return (
        find_contained(docs, known).join(notices.select("known_id", "license"), "known_id")
        .groupBy("doc_id", "license")
        .agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word"))
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences named in each document."""
    return scan_licenses(read_table(spark, sf_dir, "documents"), license_notices(spark))

"""Tests for licence detection on known notices. Copyright holders and surrounding text are synthetic."""

from pyspark.sql.functions import lit

from civistrata.llm.licence_rules import LicenceCatalogue, LicenceRule
from civistrata.llm.licences import detect_document_licences, scan_licences
from civistrata.sources.datasets import read_dataset
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_no_udf_or_shuffle,
    documents,
    make_random_text,
)

BSD_GRANT = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_NAME = """ * 3. Neither the name of Acme Inc. nor the names of its contributors may be used to endorse or
 *    promote products derived from this software without specific prior written permission.
"""
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "
MIT_WARRANTY = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND. '
GNU_NOTICE = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU Lesser General Public License as published by
# the Free Software Foundation, either version 2.1 of the License, or
# (at your option) any later version."""
GNU_TEXT = """      GNU {}GENERAL PUBLIC LICENSE
         Version 3, 29 June 2007

 Copyright (C) 2007 Free Software Foundation, Inc.
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed."""
APACHE_TITLE = "    Apache License\n  Version 2.0, January 2004\n\n"
APACHE_TERMS = 'Definitions.\n\n"License" shall mean the terms and conditions for use, reproduction, and distribution'
BOOST_TEXT = """Permission is hereby granted, free of charge, to any person or organization obtaining a copy.
The copyright notices in the Software and this entire statement, including the above license grant, must be included."""

CASES = [
    (
        f"Copyright Acme. All rights reserved.\n{BSD_GRANT}{BSD_SOURCE}{BSD_BINARY}{BSD_NAME}",
        ["BSD-3-Clause"],
    ),
    (BSD_GRANT + BSD_SOURCE + BSD_BINARY, ["BSD-2-Clause"]),
    (BSD_GRANT + BSD_BINARY + BSD_SOURCE, []),
    (MIT_GRANT + MIT_NOTICE + MIT_WARRANTY, ["MIT"]),
    (MIT_GRANT + MIT_WARRANTY, ["MIT-0"]),
    (GNU_NOTICE, ["LGPL-2.1-or-later"]),
    (GNU_TEXT.format(""), ["GPL-3.0"]),
    (GNU_TEXT.format("LESSER "), ["LGPL-3.0"]),
    (APACHE_TITLE + APACHE_TERMS, ["Apache-2.0"]),
    (APACHE_TITLE, []),
    (BOOST_TEXT, ["BSL-1.0"]),
    ("Distributed under the GPLv2.", ["GPL-2.0-only"]),
    ("Distributed under the GNU GPL.", ["GPL"]),
    ("// SPDX-License-Identifier: AGPL-3.0-or-later", ["AGPL-3.0-or-later"]),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
    ),
    (
        "Licenced under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 licence.",
        ["CC-BY-NC-SA-3.0"],
    ),
    (
        "LICENSED  UNDER\tCC BY 4.0. " + "Released under the MIT License. " * 2,
        ["CC-BY-4.0", "MIT"],
    ),
    ("Tous droits réservés.", ["All-Rights-Reserved"]),
    (
        "This is not licensed under the MIT License. We compared the Apache License with others at MIT.",
        [],
    ),
    (
        f"{make_random_text(1, 60_000)} Licensed under the Apache License, Version 2.0",
        ["Apache-2.0"],
    ),
]


def test_detects_licences_in_known_notices(spark):
    rows = (
        scan_licences(documents(spark, list(enumerate(text for text, _ in CASES))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.licenses for row in rows] == [licences for _, licences in CASES]
    assert rows[2].license_sentences == ["bsd_grant", "bsd_binary", "bsd_source"]


def test_query_detects_declared_licences_without_udf_or_shuffle(spark, data_dir):
    phrases = {
        "Apache-2.0": "Apache",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0-only": "GNU General",
        "MIT": "MIT License",
    }
    licences_df = detect_document_licences(spark, data_dir)
    assert_no_udf_or_shuffle(licences_df)
    rows = licences_df.join(
        read_dataset(spark, data_dir, "documents"), "doc_id"
    ).collect()
    for row in rows:
        fallback = ["All-Rights-Reserved"] * ("All rights reserved" in row.text)
        assert row.licenses == (
            [name for name, phrase in phrases.items() if phrase in row.text] or fallback
        )
    assert any(row.licenses for row in rows)


def test_custom_catalogue_handles_edge_case_rows_column_conflicts_and_empty_input(
    spark,
):
    catalogue = LicenceCatalogue(
        {"ask": "ask first", "pay": "pay first"},
        [LicenceRule("House", "ask pay")],
        ["first"],
    )
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (1, "Ask first. Then pay first.")]
    ).withColumn("Licenses", lit(0))
    licences_df = scan_licences(docs, catalogue)
    assert licences_df.columns == ["doc_id", "text", "licenses", "license_sentences"]
    assert sorted(row[2:] for row in licences_df.collect()) == [([], [])] * len(
        EDGE_CASE_ROWS
    ) + [(["House"], ["ask", "pay"])]
    assert scan_licences(docs.limit(0), catalogue).collect() == []

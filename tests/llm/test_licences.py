"""Tests for licence detection on realistic notices. The copyright holders are fictional."""

from dataclasses import replace

import pyarrow.parquet as pq

from pricetrail.llm import queries
from pricetrail.llm.licence_rules import KINDS, Catalogue, Rule, common_licences
from pricetrail.llm.licences import scan_licences
from tests.llm.corpora import collect_by_id, documents, get_query_plan, generate_text

MIT = """Copyright (c) 2020 Example Co. Ltd.

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies.
{}
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM."""

BSD_HEADER = """/* Copyright 1999 Example. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * {}
 *
 * THIS SOFTWARE IS PROVIDED BY THE AUTHOR ``AS IS'' AND ANY WARRANTIES ARE DISCLAIMED. */"""
BSD_SOURCE_CLAUSE = (
    "1. Redistributions of source code must retain the above copyright\n * notice. "
)
BSD_BINARY_CLAUSE = (
    "2. Redistributions in binary form must reproduce the above copyright notice. "
)
BSD_ADVERTISING_CLAUSE = (
    "3. All advertising materials mentioning features or use of this software say so. "
)
BSD_ENDORSEMENT_CLAUSE = (
    "4. No name may be used to endorse or promote products derived from this software. "
)

GNU = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU {} Public License as published by
# the Free Software Foundation; {}.
#
# This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY."""
OR_LATER_CLAUSE = (
    "either version 2 of the License, or\n# (at your option) any later version"
)

APACHE_HEADER = """// Copyright 2021 Example Inc. All Rights Reserved.
// Licensed under the Apache License, Version 2.0 (the "License");
// you may not use this file except in compliance with the License.
// You may obtain a copy of the License at the usual place."""

CASES = [
    (MIT.format(""), ["MIT"], "permissive"),
    (MIT.format("The Software shall be used on Tuesdays only."), [], "unknown"),
    (
        BSD_HEADER.format(BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE),
        ["BSD-2-Clause"],
        "permissive",
    ),
    (
        BSD_HEADER.format(
            BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + BSD_ENDORSEMENT_CLAUSE
        ),
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        BSD_HEADER.format(
            BSD_SOURCE_CLAUSE
            + BSD_BINARY_CLAUSE
            + BSD_ADVERTISING_CLAUSE
            + BSD_ENDORSEMENT_CLAUSE
        ),
        ["BSD-4-Clause"],
        "permissive",
    ),
    (
        BSD_HEADER.format(BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE),
        ["LicenseRef-All-Rights-Reserved"],
        "reserved",
    ),
    (GNU.format("General", OR_LATER_CLAUSE), ["GPL-2.0-or-later"], "copyleft"),
    (GNU.format("Lesser General", "version 2.1"), ["LGPL-2.1-only"], "copyleft"),
    (GNU.format("Affero General", "version 3"), ["AGPL-3.0-only"], "copyleft"),
    (APACHE_HEADER, ["Apache-2.0"], "permissive"),
    ("SPDX-License-Identifier: MIT OR Apache-2.0", ["Apache-2.0", "MIT"], "permissive"),
    ("SPDX-License-Identifier: GPL-3.0-or-later", ["GPL-3.0-or-later"], "copyleft"),
    (
        "Released under GPLv3. Art available under CC0",
        ["CC0-1.0", "GPL-3.0-only"],
        "copyleft",
    ),
    ("Distributed under the GNU GPL.", ["LicenseRef-GPL"], "copyleft"),
    (
        "It is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("a | b |\nLicensed under CC BY-NC 4.0.\nmore", ["CC-BY-NC-4.0"], "restricted"),
    (
        "Licence: Creative Commons Attribution-ShareAlike 3.0",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    ("Licensed under CC BY-NC-ND", ["LicenseRef-CC-BY-NC-ND"], "restricted"),
    (
        "This file is in the public domain.",
        ["LicenseRef-Public-Domain"],
        "public_domain",
    ),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("They studied software at MIT and read about the GPL.", [], "none"),
    (
        f"{generate_text(200_000, 0)}\nReleased under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    ("", [], "none"),
    (None, [], "none"),
]


def test_detects_notices_and_full_licence_texts(spark):
    rows = [*(text for text, *_ in CASES), *[(None, "All rights reserved.")] * 2]
    scanned = scan_licences(documents(spark, rows))
    actual = sorted(scanned.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
    assert [(row.licences, row.kind) for row in actual[:-2]] == [
        case[1:] for case in CASES
    ]
    assert actual[1].unmatched == [
        "MIT_GRANT",
        "MIT_NOTICE",
        "UNKNOWN",
        "AS_IS",
        "NO_LIABILITY",
    ]
    assert [row.kind for row in actual[-2:]] == ["reserved"] * 2


def test_keyword_prefilter_keeps_known_sentences(spark):
    # The notices are synthetic.
    verbs = "licensed, released, distributed, available, published, provided, modify it".split(
        ", "
    )
    phrases = [f"{verb} under" for verb in verbs]
    phrases += [
        "This file is covered by",
        "Use is governed by",
        "Subject to the\n * terms of",
    ]
    phrases += ["SPDX-License-Identifier:", "Licence:"]
    spdx_ids = {
        "GNU GPL v2": "GPL-2.0-only",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "MPL 2.0": "MPL-2.0",
    }
    notices = {
        f"{phrase} {name}.": [spdx_ids[name]] for phrase in phrases for name in spdx_ids
    } | {
        "Released under GPL v2. That means GPL v2 or later.": ["GPL-2.0-or-later"],
        "You should have received a copy of the GNU FDL.": [],
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute it.": [],
    }
    docs = documents(spark, list(notices))
    unfiltered = sorted(
        scan_licences(docs, replace(common_licences(), keywords=("",))).collect()
    )
    assert [row.licences for row in unfiltered] == list(notices.values())
    assert all(row.sentence_ids for row in unfiltered)
    filtered = collect_by_id(scan_licences(docs))
    assert [
        text for text, row in zip(notices, unfiltered) if filtered[row.doc_id] != row
    ] == []


def test_rules_reference_only_known_sentences_and_kinds():
    catalogue = common_licences()
    for rule in catalogue.rules:
        assert set(rule.sentences.replace("?", "").split()) <= set(catalogue.sentences)
        assert rule.kind in KINDS


def test_supports_custom_catalogue(spark):
    sentences = {"OURS": "house rules apply", "ONLY": "in house only"}
    catalogue = Catalogue(
        ("house",), sentences, (Rule("House", "restricted", "OURS ONLY"),)
    )
    texts = ["House rules apply. In-house only!", "In-house only. House rules apply."]
    scanned = sorted(scan_licences(documents(spark, texts), catalogue).collect())
    assert [row.licences for row in scanned] == [["House"], []]


def test_licence_query_detects_notices_without_shuffle_or_python_udf(
    spark, medium_folder
):
    licence_by_line = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    scanned = queries.licence_scan(spark, medium_folder)
    assert "Exchange" not in get_query_plan(scanned) and "Python" not in get_query_plan(
        scanned
    )
    assert {doc_id: row.licences for doc_id, row in collect_by_id(scanned).items()} == {
        row["doc_id"]: [
            name for line, name in licence_by_line.items() if line in row["text"]
        ]
        for row in pq.read_table(f"{medium_folder}/documents.parquet").to_pylist()
    }

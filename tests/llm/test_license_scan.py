"""Test license detection on common notice formats. The copyright holders are fictional."""

from postpulse.llm import queries
from postpulse.llm.license_catalog import LICENSE_NAME_PATTERNS, PUBLIC_DOMAIN, RESERVED
from postpulse.llm.license_scan import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    stored,
)
from tests.support import assert_rows

BSD = [
    "/* Copyright (c) 2019 Made Up Inc.\n * All rights reserved.\n *",
    " * Redistribution and use in source and binary forms, with or without\n"
    " * modification, are permitted provided that the following conditions are met:\n *",
    " * 1. Redistributions of source code must retain the above copyright\n *    notice.",
    " * 2. Redistributions in binary form must reproduce the above\n *    copyright notice.",
    " * 3. The name of the author may not be used to endorse or promote products\n"
    " *    derived from this software without specific prior written permission. */",
]
MIT = (
    "Permission is hereby granted, free of charge, to any person\r\nobtaining a copy of this"
    " software, subject to the following conditions:\r\n\r\nThe above copyright notice and this"
    " permission notice shall be included in all copies."
)
GNU_NOTICE_TEMPLATE = (
    "# This program is free software: you can redistribute it and/or modify\n"
    "# it under the terms of the GNU {}General Public License as published by\n"
    "# the Free Software Foundation; either version {} of the License, or\n"
    "# (at your option) any later version."
)
NOTICES = {
    "\n".join(BSD): (["BSD-3-Clause"], "permissive"),
    "\n".join(BSD[:4]): (["BSD-2-Clause"], "permissive"),
    "\n".join(reversed(BSD[1:])): ([], "unknown"),
    MIT: (["MIT"], "permissive"),
    " ".join(MIT.split()): (["MIT"], "permissive"),
    GNU_NOTICE_TEMPLATE.format("", "2"): (["GPL-2.0-or-later"], "copyleft"),
    GNU_NOTICE_TEMPLATE.format("Lesser ", "2.1"): (["LGPL-2.1-or-later"], "copyleft"),
    "This work is LICENCED under the GPLv3.": (["GPL-3.0-only"], "copyleft"),
    "Distributed under the GNU GPL.": (["GPL"], "copyleft"),
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this'
    " file except in compliance with the License.": (["Apache-2.0"], "permissive"),
    "This form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: MIT OR Apache-2.0": (
        ["MIT", "Apache-2.0"],
        "permissive",
    ),
    "Available under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 licence.": (
        ["CC-BY-NC-SA-3.0"],
        "restricted",
    ),
    "Shared under CC BY-SA 4.0. Released under CC0.": (
        ["CC-BY-SA-4.0", "CC0-1.0"],
        "copyleft",
    ),
    "© 2020 Nobody. All rights reserved.": ([RESERVED], "reserved"),
    "© 2020 Nobody. All rights reserved. Released under the MIT license.": (
        ["MIT"],
        "permissive",
    ),
    "This text is in the public domain.": ([PUBLIC_DOMAIN], "permissive"),
    "This file isn't licensed under the MIT License.": ([], "unknown"),
    "They argued about the GPL and the MIT License.": ([], "unknown"),
    "Der Hund spielt mit dem Ball.": ([], "none"),
}


def test_detects_notices_embedded_in_text(spark):
    texts = [
        f"{generate_text(i)}.\n{notice}\n\n{generate_text(-i)}"
        for i, notice in enumerate(NOTICES)
    ]
    results = (
        scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [(row.licenses, row.terms) for row in results] == list(NOTICES.values())
    assert " ".join(results[1].sentence_ids) == (
        "copyright reserved bsd_permission bsd_source bsd_binary"
    )


def test_detects_short_grant_for_every_license_name(spark):
    grants = {f"Released under {name}.": [name] for name in LICENSE_NAME_PATTERNS} | {
        "Text is available under the GFDL.": ["GFDL"],
        "Released under the MIT.": ["MIT"],
        'Released under "MIT".': ["MIT"],
        "Use is governed by the\nMIT terms.": ["MIT"],
        "Shared under CC Zero.": ["CC0-1.0"],
        "Shared under CC Attribution 4.0.": ["CC-BY-4.0"],
        "Shared under Creative-Commons BY-SA.": ["CC-BY-SA"],
    }
    texts = [*grants, "The disc was replaced under the mitre."]
    *licensed_rows, unlicensed_row = (
        scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert {texts[row.doc_id]: row.licenses for row in licensed_rows} == grants
    assert unlicensed_row.terms == "none"


def test_detects_no_licenses_in_edge_case_rows(spark):
    result_df = scan_licenses(documents(spark, EDGE_CASE_TEXTS))
    assert_rows(result_df, [(doc_id, [], "none", []) for doc_id, _ in EDGE_CASE_TEXTS])


def test_scans_standard_corpus_without_shuffle(spark, standard):
    license_by_phrase = {
        "MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
        "General Public License, version 3": "GPL-3.0-only",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": RESERVED,
    }
    report_df = queries.license_report(spark, standard)
    assert "Exchange" not in get_physical_plan(report_df)
    assert {row.doc_id: set(row.licenses) for row in report_df.collect()} == {
        doc_id: {name for phrase, name in license_by_phrase.items() if phrase in text}
        for doc_id, text in stored(standard, "documents", "doc_id", "text")
    }

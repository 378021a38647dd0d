from franchise.llm.licenses import find_licenses
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_families_unknown_licences_and_ordinary_lines(spark):
    ordinary = [f"{prose(i, 30)}\n{prose(i + 100, 8)}" for i in range(60)]
    stated = {
        "apache": "Licensed under the Apache License, Version 2.0.", "mit": "released under the MIT license",
        "gpl": "This work is licensed under the GNU General Public License, version 3.", "creative commons": "Licensed under CC BY-NC 4.0.",
        "unknown": "All rights reserved."}
    texts = ODD_TEXTS + ordinary + [f"{prose(7, 20)}\n{line}\n{prose(8, 20)}" for line in stated.values()] * 2
    got = find_licenses(documents(spark, texts)).collect()
    first = len(ODD_TEXTS) + len(ordinary)
    assert {(r.doc_id, r.line, r.family, r.confirmed) for r in got} == {
        (first + i, 1, family, family != "unknown") for i, family in enumerate([*stated] * 2)}


def test_statements_without_the_word_licence(spark):
    stated = {
        "Distributed under GPLv3.": "gpl", "Released under the GNU LGPL, version 2.1.": "gpl", "Released under Apache 2.0.": "apache",
        "Creative Commons Attribution 4.0 International": "creative commons", "CC0 1.0 Universal": "creative commons",
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES '
        "OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.": "mit"}
    texts = [prose(i, 30) for i in range(60)] + [f"{prose(7, 20)}\n{line}" for line in stated]
    got = find_licenses(documents(spark, texts)).collect()
    assert {(r.doc_id, r.line, r.family) for r in got} == {(60 + i, 1, family) for i, family in enumerate(stated.values())}


def test_empty_table(spark):
    assert find_licenses(documents(spark, [None]).limit(0)).count() == 0

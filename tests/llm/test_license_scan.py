import re

from rivulet.llm.license_scan import NOTICES, PHRASES, Scanner, scan


def test_phrases_match_brute_force(table, odd_texts):
    texts = [*odd_texts, "Under the MIT License.", "x under-the\nmit license; under the mit license", "under the mit licenses",
             "sunder the mit license", "Apache License, Version 2.0", "apache license version 20", "CC BY-NC 4.0 cc by nc", "ccby nc", "éunder the mit license"]
    for row in scan(table(texts)).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or ""))
        expected = [(label, i) for label, phrase in PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        assert row.n_words == len(words)
        assert sorted((p.label, p.word) for p in row.places) == sorted(expected)


def test_misspelt_notices_are_found_and_other_versions_are_not():
    scanner = Scanner()
    text = "some words. relesed under teh mit license"
    assert [(label, text[a:b], e) for label, a, b, e in scanner(text)] == [("mit", text[12:], 3)]
    assert {x[0] for x in scanner("licensed under the apache licence, version 2.0.")} == {"apache-2"}
    assert {x[0] for x in scanner("the gnu general public license, version 3.")} == {"gpl-3"}
    assert scanner("released from the old license of the city") == [] == scanner("")


def test_a_misspelt_notice_is_found_beside_a_better_one():
    text = "gnu general publc licence, version 3, gnu general public license, version 2"
    assert {x[0] for x in Scanner()(text)} == {"gpl-3", "gpl-2"}


def test_every_notice_has_its_own_label_and_no_other():
    scanner = Scanner()
    for label, notices in NOTICES.items():
        for notice in notices:
            for text in (notice, f"(c) us. {notice}.", notice[:5] + notice[6:], "x " + notice.replace("license", "licence")):
                assert {x[0] for x in scanner(text)} == {label}, text
    assert scanner("licensed under the gpl license") == []
    assert scanner("x " * 50_000 + "released under the mit license")[0][1:] == (100_000, 100_030, 0)


def test_tables_without_rows_and_with_repeated_rows(table):
    assert scan(table([])).count() == 0
    rows = scan(table([(1, "Released under the MIT License", None)] * 2 + [(None, None, None)])).collect()
    assert sorted((str(r.doc_id), r.n_words, [s.label for s in r.spans]) for r in rows) == [("1", 5, ["mit"]), ("1", 5, ["mit"]), ("None", 0, [])]

import re

from dailypanel.llm import license_scan
from texts import ODD, documents, prose

NOTICES = [
    "Licensed under CC BY-NC 4.0. All rights, all rights reserved!",
    "This work is licensed under the GNU General Public License, version 3. General public license",
    "Released under the MIT License.", "Licensed under the Apache License, Version 2.0.",
    "general public", "cc\nby cc by", "All Rights Réserved", "license the mit",
]


def test_base_phrases_stand_where_a_plain_search_finds_them(spark):
    df = license_scan.scan_licences(documents(spark, [*ODD, *NOTICES, prose(2, 200) + NOTICES[0]]))
    for r in df.collect():
        text = "".join(c.lower() if c.isascii() else c for c in r["text"] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places, labels = [], set()
        for label, phrase in license_scan.BASE_PHRASES.items():
            k = len(phrase.split())
            here = [i for i in range(len(words)) if words[i : i + k] == phrase.split()]
            places += here
            labels |= {label} if here else set()
        expected = (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels)))
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == expected
        assert 0 <= r["score"] <= 1
        assert labels <= set(r["labels"].split(","))


def test_templates_name_the_licence(spark):
    rows = license_scan.scan_licences(documents(spark, NOTICES)).where("doc_id is not null").collect()
    labels = {r["doc_id"]: r["labels"] for r in rows}
    assert labels[0] == "cc-by,cc-by-nc,reserved"
    assert labels[1] == "gpl,gpl-3"
    assert (labels[2], labels[3], labels[4], labels[7]) == ("mit", "apache-2.0", "", "")


def test_rare_words_lead_to_phrases():
    common = {w: 90 for w in (b"the", b"license", b"public", b"version")}
    index = license_scan.LicenceIndex(common, 100)
    assert index.candidates(common) == []
    assert index.candidates([b"the", b"mozilla"]) == [((b"mozilla", b"public", b"license"), 0)]


def test_empty_table(spark):
    assert license_scan.scan_licences(documents(spark, ["a", "b"]).limit(0)).collect() == []

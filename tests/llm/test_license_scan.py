import random
import re

import pytest

from cardrisk.llm.license_scan import SuffixAutomaton, scan_licenses
from cardrisk.llm.license_texts import NOTICES, PHRASES
from tests.llm.rows import ODD, frame, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_matching_statistics_equal_brute_force():
    draw = random.Random(5)
    sequences = [[draw.randrange(3) for _ in range(draw.randrange(1, 14))] for _ in range(12)]
    text = [draw.randrange(4) for _ in range(600)]
    automaton, state, matched = SuffixAutomaton(sequences), 0, 0
    for i, word in enumerate(text):
        state, matched = automaton.step(state, matched, word)
        ends = lambda run: {(k, e) for k, s in enumerate(sequences) for e in range(len(run), len(s) + 1) if s[e - len(run):e] == run}
        longest = next(n for n in range(min(14, i + 1), -1, -1) if n == 0 or ends(text[i + 1 - n:i + 1]))
        assert matched == longest
        if matched:
            assert {e for e in automaton.ends[state] if e[1] >= matched} == ends(text[i + 1 - matched:i + 1])


def test_phrases_equal_brute_force(spark):
    pieces = ["MIT License", "mit.license", "MIT-\nLICENSE", "license mit", "Apache License, Version 2.0", "apache", "license",
              "GNU General Public License", "general public general public license", "mit", "İMIT license", "42", "é"]
    draw = random.Random(1)
    texts = [" ".join(draw.choice(pieces) for _ in range(draw.randrange(40))) for _ in range(60)] + ODD + [prose(1, 9000) + " MIT License"]
    texts += texts[:3]
    got = {r.doc_id: r for r in scan_licenses(frame(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        found = WORD.findall(lower(text))
        places = sorted((p, label) for phrase, label in PHRASES.items() for n in [len(phrase.split())]
                        for p in range(len(found) - n + 1) if found[p:p + n] == phrase.split())
        row = got[3 * (i + 1)]
        assert row.n_words == len(found) and [(p.start, p.label) for p in row.places] == places
        assert 0 <= row.score <= 1 and (row.score == 1 or not places)


def test_notices_are_found_whole_reworded_and_cut(spark):
    notice = dict(NOTICES)["bsd"]
    found = notice.split()
    texts = [
        prose(2, 50) + " " + notice + " " + prose(3, 50),
        " ".join(found[:8] + ["surely", "and", "also"] + found[8:]),  # words put in
        " ".join(found[:6]),  # too little of it
        " ".join(found[12:] + found[:12]),  # halves the wrong way round
        "Licensed under CC BY-NC 4.0.",
        notice + " " + "filler " * 30 + notice,
    ]
    got = [r for r in scan_licenses(frame(spark, texts)).orderBy("doc_id").collect()]
    labels = [[s.label for s in r.spans] for r in got]
    assert labels == [["bsd"], ["bsd"], [], [], ["cc-by-nc"], ["bsd", "bsd"]]
    assert (got[0].spans[0].start, got[0].spans[0].share) == (len(WORD.findall(lower(prose(2, 50)))), 1.0)
    assert got[1].spans[0].end - got[1].spans[0].start == len(found) + 3
    assert 0 < got[2].score < 0.6


def test_empty_table_and_bad_phrases(spark):
    assert scan_licenses(frame(spark, ["x"]).where("doc_id < 0")).count() == 0
    with pytest.raises(Exception, match="needs a word"):
        scan_licenses(frame(spark, ["x"]), phrases={"...": "dots"}).collect()

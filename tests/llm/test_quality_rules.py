"""Line-first cleaning on hand-worked texts."""

from __future__ import annotations

import random

from commentsense.llm import quality_rules as Q

GOOD = "one two three four five six seven eight nine ten eleven twelve"
MORE = "and then some other words that were never said before today"


def _verdicts(make_docs, texts):
    rows = Q.clean_lines(make_docs(texts, quality="clash")).orderBy("doc_id").collect()
    return [r.quality for r in rows]


def test_lines_are_removed_and_heavy_losses_reject(make_docs):
    bar = "Home | News | Sport | Contact"
    noise = " ".join(f"{word}###" for word in MORE.split())
    mostly_noise = f"{GOOD}\n{noise}"
    got = _verdicts(
        make_docs,
        [f"{GOOD}\n{bar}\n{MORE}", mostly_noise, f"{GOOD}\n\n{GOOD}", None, "", " \n\t", GOOD],
    )
    assert got[0].kept and got[0].clean_text == f"{GOOD}\n{MORE}" and got[0].n_removed_lines == 1
    assert not got[1].kept and not got[1].base_failed
    assert (got[2].n_dup_lines, got[2].n_repeat_words, got[2].base_failed) == (1, 24, True)
    for empty in got[3:6]:
        assert (empty.n_words, empty.base_failed, empty.kept) == (0, True, False)
    assert got[6].kept and got[6].word_chars == len(GOOD) - 11


def test_navigation_bars_with_any_separator():
    for separator in "|>»•·/":
        line = f" {separator} ".join(["Home", "News", "Sport", "Contact"])
        assert Q.line_fault(line, line.split()) == "navigation"
        assert Q.judge(f"{GOOD}\n{line}")["clean_text"] == GOOD


def test_phrases_are_whole_words_and_menus_have_no_closing_mark():
    fault = lambda line: Q.line_fault(line, line.split())
    for line in ("The dialog in the film", "We design upgrades", "Her blog in French", "Der Hund und die Katze schlafen"):
        assert fault(line) is None
    assert fault("Please log in to continue.") == fault("Sign up now") == "boilerplate"
    assert fault("Home Products About Us Contact") == "menu"
    assert fault("Anna Maria Schmidt.") is None


def test_repeated_words_equal_brute_force():
    rng = random.Random(3)
    for _ in range(300):
        words = [rng.choice("ab") for _ in range(rng.randrange(0, 25))]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert Q.repeated_words(words) == len(hit)


def test_words_end_at_ascii_white_space_only():
    assert Q.judge("a b\x1cc d\x0be")["n_words"] == 3


def test_empty_table(make_docs):
    assert Q.clean_lines(make_docs([])).collect() == []

"""Made-up conversations, some with the template's own signs, through the format and back."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from plumage.llm.chat_format import format_turn, formatted_conversations, parse

PIECES = st.lists(st.sampled_from(["\\", "### ", "user: ", "</turn>", "\n", " ", "a", "é", ":", "### user: "]), max_size=12).map("".join)


@given(st.lists(st.tuples(PIECES, PIECES), min_size=1, max_size=4))
def test_any_turns_come_back(turns):
    written = [format_turn(role, text) for role, text in turns]
    assert parse("".join(w for w, _, _ in written)) == turns


def test_plain_text_stays_as_it_is():
    written, begin, end = format_turn("user", "a \\ b # c")
    assert written == "### user: a \\ b # c\n</turn>\n" and written[begin:end] == "a \\ b # c"


def test_figures_of_conversations(spark):
    sign = "\\### Assistant: </turn> ok"
    rows = [(1, 1, "assistant", "b" * 700_000), (1, 0, "user", "a"), (1, 2, "assistant", "c" * 700_000), (1, 3, "assistant", None),
            (2, 0, None, sign), (2, 0, "assistant", sign), (2, 0, "assistant", sign), (None, 5, "system", "")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, part int")
    got = {r.conv_id: r for r in formatted_conversations(table).collect()}
    assert set(got) == {1, 2, None}
    for conv_id in got:
        turns = sorted(((t, r or "", x or "") for c, t, r, x in rows if c == conv_id))
        said = "".join(x for _, r, x in turns if r == "assistant")
        one = got[conv_id]
        assert one.n_turns == len(turns)
        assert one.turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in turns).encode()).hexdigest()
        assert (one.loss_chars, one.loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())
    assert formatted_conversations(table.limit(0)).collect() == []

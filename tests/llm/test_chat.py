"""Chat templates and formatted conversations; all turns are made up for the tests."""

import hashlib
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from batchcraft.llm import chat
from batchcraft.llm.templates import ITEM, START, STOP, Insert, TemplateError, Text, compile_template, fold_body, parse

ROWS = "conv_id bigint, turn bigint, role string, text string, part int, learned string"


def rendered(source, **values):
    return "".join(x for x in compile_template(source)(values) if isinstance(x, str))


@pytest.mark.parametrize("source, expected", [
    ("a {{ x }} b", "a 1 b"),
    ("{{ 'it\\'s' + \"\\n\" ~ 2 }}", "it's\n2"),
    ("{{ 1 + 2 * 3 - 4 }}{{ -x }}", "3-1"),
    ("{{ m.role | upper }}{{ m['role'] }}{{ m.other }}", "USERuser"),
    ("{{ 'yes' if 'us' in m.role and not x == 2 else 'no' }}", "yes"),
    ("{{ none or 'b' }}{{ x > 0 and x <= 1 }}", "bTrue"),
    ("{% for i in xs %}{{ i }}{% if not loop.last %}, {% endif %}{% endfor %}.", "3, 4, 5."),
    ("{% for i in none %}{{ i }}{% endfor %}{# gone #}", ""),
    ("{% set y = x + 1 %}{% for i in xs %}{% set y = i %}{% endfor %}{{ y }}", "2"),
    ("  {%- if x == 2 %} a {% elif x == 1 -%} b {% else %} c {% endif -%}  ", "b "),
    ("{{ xs[0] }}{{ xs[-1] }}{{ xs[9] }}{{ xs | length }}", "353"),
])
def test_template_language(source, expected):
    assert rendered(source, x=1, m={"role": "user"}, xs=[3, 4, 5]) == expected


@pytest.mark.parametrize("source", ["{{ x.__class__ }}", "{{ ''.join }}", "{{ x() }}", "{{ 'a' * 9 }}", "{{ x | eval }}", "{% for i in x %}", "{% import os %}", "{{ 1 2 }}", "{% endif %}"])
def test_templates_cannot_reach_beyond_their_values(source):
    with pytest.raises(TemplateError):
        rendered(source, x=1)


def test_constants_are_folded():
    assert fold_body(parse("a{% if 1 == 2 %}b{% else %}{{ 'c' + 'd' | upper }}{% endif %}{{ x if true else y }}")) == [Text("acD"), Insert(("x",))]


def test_generation_marks_and_lazy_loops():
    def turns():
        yield "p"
        yield "q"
        raise AssertionError("read too far ahead")

    output = compile_template("{% for t in ts %}{% generation %}{{ t }}{% endgeneration %};{% endfor %}")({"ts": turns()})
    assert [next(output) for _ in range(5)] == [START, "p", STOP, ";", ITEM]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", "<s>"]), st.lists(st.sampled_from([*chat.INSTRUCTIONS.controls, "\\", "<", "/", "s>", "[", "INST]", " ", "\n", "é", "a"])).map("".join))))
def test_any_text_is_read_back(turns):
    guard = chat.guards(chat.INSTRUCTIONS.controls)[0]
    output = compile_template(chat.INSTRUCTIONS.template, {"guard": guard})({"turns": [{"role": r, "text": t} for r, t in turns]})
    assert list(chat.read_turns("".join(x for x in output if isinstance(x, str)))) == turns


CONVERSATIONS = [
    (1, 1, "assistant", "Hello."), (1, 0, "user", "Hi </s>"), (1, 2, None, None), (2, 0, "system", "Be brief."), (2, None, "assistant", "[INST] \\ [/INST]"),
    (2, 1, "assistant", ""), (2, 1, "assistant", ""), (3, 0, "user", "x" * 3000), (3, 1, "assistant", "é" * 3000), (3, 2, "assistant", "z" * 10), (None, 0, "user", "who?"),
]


@pytest.mark.parametrize("row_chars", [100, chat.ROW_CHARS])
def test_digests_equal_the_source(spark, monkeypatch, row_chars):
    monkeypatch.setattr(chat, "ROW_CHARS", row_chars)
    rows = spark.createDataFrame([(*r, 5, "x") for r in CONVERSATIONS], ROWS).repartition(4)
    order = lambda r: tuple((x is not None, x or 0 if isinstance(x, int) else x or "") for x in r)
    expected = []
    for conv_id, own in groupby(sorted(CONVERSATIONS, key=order), key=lambda r: r[0]):
        turns = [(r or "", t or "") for *_, r, t in own]
        loss = "".join(t for r, t in turns if r == "assistant")
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        expected.append((conv_id, len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), sha(loss)))
    formatted = chat.formatted_conversations(rows)
    found = chat.conversation_digests(formatted).collect()
    assert sorted((tuple(r)[:5] for r in found), key=str) == sorted(expected, key=str)
    texts = formatted.collect()
    assert max(r.part for r in texts) == (2 if row_chars == 100 else 0)
    assert {r.conv_id: r.formatted_chars for r in found}[3] == sum(len(r.text) for r in texts if r.conv_id == 3)


def test_empty_table(spark):
    assert chat.conversation_digests(chat.formatted_conversations(spark.createDataFrame([], ROWS))).collect() == []

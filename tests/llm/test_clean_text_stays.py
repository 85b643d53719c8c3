"""Clean texts of any script, short texts and ordinary words come through unharmed. All texts and secrets are made up."""

import os
import random
import re
import string

import pytest
from hitcast.llm.language_id import folded
from hitcast.llm.packing import pack_documents
from hitcast.llm.secret_scan import find_secrets, learn_secrets

CHINESE = "春天的河边有很多人在散步，孩子们放着风筝，老人坐在树下喝茶聊天。远处的山还留着一点雪，风从那里吹来，带着新草的气味。"
JAPANESE = "駅の前には小さな本屋があり、店の人は客が来るたびに静かに挨拶をする。雨の日には傘を貸してくれるので、町の人に愛されている。"
THAI = "ตลาดเช้าริมแม่น้ำเปิดตั้งแต่ก่อนฟ้าสาง ชาวบ้านนำผักและผลไม้มาขายพร้อมกับรอยยิ้ม เด็กๆ วิ่งเล่นอยู่ใกล้สะพานไม้เก่า "
PROSE = """The key: understanding the reader|private: conversations about money|Key: Tchaikovsky wrote it|her secret: patience and practice
the pass: mountaineers call it dangerous|token: something given as a keepsake|auth = authorship in old catalogues|A passphrase: yesterday evening
Key: Responsibilities of the committee|credentials: journalists were admitted|key - wonderful memories of summer|The private: information stays here""".replace("\n", "|").split("|")


def documents(spark, texts):
    return spark.createDataFrame([(i, t, None, "made", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars int")


def test_only_letters_make_a_language():
    assert [folded(t) for t in ("½", "² ① 7", "", None, "_-")] == [b""] * 5
    assert folded("½ Maß") == "½ maß".encode() and folded("漢") == "漢".encode()


@pytest.mark.parametrize("text", ["ok so", "word"])
def test_short_texts_are_packed_tightly(spark, text):
    pieces = pack_documents(documents(spark, [text] * 6000).coalesce(1), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).toPandas()
    used = pieces.length.sum()
    assert len(pieces) >= 6000 and used / (2048 * pieces.sequence_id.nunique()) > 0.95 - 2048 / used


def made_secret(draw):
    name = draw.choice(["pwd", "auth", "credentials", "private_key", "key", "bearer", "passcode"])
    value = "".join(draw.choice(string.ascii_letters + string.digits) for _ in range(draw.randrange(9, 20))) + "7x"
    return f"{draw.choice(['', 'set ', 'use '])}{name}{draw.choice([': ', '=', ' = '])}{value}{draw.choice(['', ' now', ','])}", value


def test_secrets_are_told_from_words_after_the_same_names(spark):
    draw = random.Random(99)
    words = re.findall(r"[A-Za-z]{8,}", " ".join(PROSE)) + "weather mountains afterwards Quartett bibliothèque Geschwindigkeit montaña ordinateur".split()
    prose = PROSE + [f"{draw.choice(['The key', 'private', 'Secret', 'auth', 'pass'])}: {draw.choice(words)} {draw.choice(words)}" for _ in range(100)]
    secrets = [made_secret(draw) for _ in range(112)]
    tagger = learn_secrets(documents(spark, prose[:12] + ["nothing to see here"] * 3))
    false = sum(bool([s for s in find_secrets(t, tagger) if s[0] == "tagged"]) for t in prose)
    true = sum(any(value in t[a:b] for _, a, b in find_secrets(t, tagger)) for t, value in secrets)
    assert true / len(secrets) >= 0.9 and true / (true + false) >= 0.9
    assert not any(s[0] == "tagged" for t in PROSE[:3] for s in find_secrets(t, tagger))

"""Small tables for the tests. All texts are made up, the broken ones on purpose."""

DOCS = "doc_id long, text string, lang string, source string, score double"

ODD_TEXTS = [
    None, "", " ", "a", "a  b   c ", "  lead", "\n\n a\n", "don't it's I'LL", "1234 ½ ² é é́", "▁x ▁▁ y",
    "İstanbul ΣΑΣ σς Straße", "x<|endoftext|>y <|endoftext|>", "日本語 テスト 😀👨‍👩‍👧", "a b\x85c\x1cd\te", "  　x",
    "<s> </s> <unk> <0x0A>", "long" * 5000, "word, " * 4000, "ꟓ Ꭰꭰ ɐɏ ŉ ſ ǅ", "a" * 300,
]


def documents(spark, texts, first=0):
    """Documents of the given texts; ``score`` is an extra column whose name an operator may also use."""
    rows = [(first + i, t, "en" if i % 2 else None, None, 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)

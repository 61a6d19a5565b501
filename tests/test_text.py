import regex as re
import unicodedata

from pyspark.sql import functions as F

from mercato.functions import text as X


def python_tokens(text, stop):
    out = []
    for tok in re.findall(X.TOKEN_PATTERN, text.lower()):
        tok = "".join(c for c in unicodedata.normalize("NFKD", tok) if not unicodedata.combining(c))
        if tok and tok not in stop:
            out.append(tok)
    return out


def test_tokens_match_the_python_rule(spark):
    # Made-up review texts with accents, short words, stop words and line breaks.
    texts = ["Produto ótimo, chegou rápido!!", "NÃO recebi o pedido\nPéssimo atendimento",
             "Entrega no prazo; embalagem frágil e caixa amassada", "ação coração pão à vista", "", None,
             "ok é só isso", "Muito bom 10/10 recomendo a todos voltarei"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.x for r in df.select(X.tokens("t").alias("x")).collect()]
    stop = set(X.stopwords())
    assert got == [python_tokens(t or "", stop) for t in texts]


def test_bigrams_of_adjacent_tokens(spark):
    df = spark.createDataFrame([(["a1", "b2", "c3"],), (["x"],), ([],)], "t array<string>")
    got = [r.b for r in df.select(X.bigrams(F.col("t")).alias("b")).collect()]
    assert got == [["a1 b2", "b2 c3"], [], []]


def test_tokens_are_worked_out_once_for_all_pairs():
    assert str(X.bigrams(X.tokens("t"))).count("regexp_extract_all") == 1


def test_compatibility_letters_come_out_in_lower_case(spark):
    from mercato.functions.text import without_accents
    texts = spark.createDataFrame([("Marca™ É №5",), (None,)], "t string").select(without_accents(F.col("t")))
    assert [r[0] for r in texts.collect()] == ["marcatm e no5", None]

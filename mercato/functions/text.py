"""Review-text tokenisation as built-in column expressions (no Python UDF).

A token is a run of three or more letters of the lower-cased text; accents are then stripped and stop words removed.
The length rule is applied before accent stripping and the stop-word test
after it.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Three letters of any script or more.
TOKEN_PATTERN = r"\p{L}{3,}"

# Accent stripping for lower-case Latin letters:
# each accented letter and the plain letter it decomposes to.
ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
PLAIN = "aaaaaaceeeeiiiinooooouuuuyy"

# Words that most order reviews hold and that tell them apart in nothing.
REVIEW_WORDS = ["produto", "produtos", "pedido", "entrega"]


@lru_cache(maxsize=1)
def stopwords() -> list[str]:
    """Spark ML's English and Portuguese stop words without accents, and review words."""
    from pyspark.ml.feature import StopWordsRemover
    plain = str.maketrans(ACCENTED, PLAIN)
    known = [w for lang in ("english", "portuguese") for w in StopWordsRemover.loadDefaultStopWords(lang)]
    return sorted({w.lower().translate(plain) for w in known} | set(REVIEW_WORDS))


def tokens(text) -> Column:
    """Array of filtered tokens of a text column (empty for NULL)."""
    t = F.col(text) if isinstance(text, str) else text
    raw = F.regexp_extract_all(F.lower(F.coalesce(t, F.lit(""))), F.lit(TOKEN_PATTERN), 0)
    stripped = F.transform(raw, lambda w: F.translate(w, ACCENTED, PLAIN))
    return F.filter(stripped, lambda w: ~w.isin(stopwords()))


def bigrams(tok: Column) -> Column:
    """Adjacent token pairs 'a b' of a token array."""
    def pairs(t: Column) -> Column:
        n = F.greatest(F.size(t) - 1, F.lit(0))
        return F.zip_with(F.slice(t, 1, n), F.slice(t, 2, n), lambda a, b: F.concat(a, F.lit(" "), b))

    # As the element of an array, the tokens are worked out once and not for every pair.
    return F.transform(F.array(F.coalesce(tok, F.array().cast("array<string>"))), pairs)[0]


# Portuguese review terms (accent-stripped, as tokens come out) and English
# renderings. Several terms share a rendering, so their counts merge.
PT_EN_TERMS = {
    "atraso": "delay", "demorou": "delay", "aguardando": "waiting", "rapida": "fast",
    "rapido": "fast", "chegou": "arrived", "veio": "arrived", "entrega": "delivery",
    "prazo": "deadline", "rastreio": "tracking", "correio": "post office",
    "transportadora": "carrier", "diferente": "different", "igual": "same",
    "insatisfeito": "dissatisfied", "satisfeito": "satisfied", "material": "material",
    "qualidade": "quality", "acabamento": "finish", "nota": "invoice", "fiscal": "tax",
    "preco": "price", "dinheiro": "money", "justo": "fair", "informacao": "information",
    "quebrado": "broken", "amassado": "dented", "aberta": "opened", "errado": "wrong",
    "faltou": "missing", "unidades": "units", "usei": "used", "gostei": "liked",
    "recomendo": "recommend", "voltarei": "will return", "comprar": "buy",
    "comprei": "bought", "recebi": "received", "atencioso": "attentive",
    "atencao": "attention", "confiavel": "reliable", "vendedor": "seller",
    "resposta": "answer", "devolucao": "return", "troca": "exchange", "volta": "return",
    "pequeno": "small", "grande": "large", "tamanho": "size", "cor": "colour",
    "foto": "photo", "caixa": "box", "embalagem": "packaging", "fragil": "fragile",
    "bonito": "beautiful", "perfeita": "perfect", "excelente": "excellent",
    "otimo": "great", "bom": "good", "pessimo": "terrible", "funciona": "works",
    "parou": "stopped", "produto": "product", "item": "item", "pedido": "order",
    "loja": "store", "bastante": "plenty", "duas": "two", "tambem": "also",
    "avo": "grandmother", "maca": "apple", "pao": "bread", "agua": "water",
    "coracao": "heart", "onibus": "bus", "acao": "action",
}


def without_accents(text) -> Column:
    """Lower-case text in Unicode's compatibility decomposition, its marks removed.

    The decomposition can bring capitals back (™ becomes TM), so its result is lowered again.
    """
    @F.pandas_udf("string")
    def decomposed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: unicodedata.normalize("NFKD", t), na_action="ignore")

    return F.lower(F.regexp_replace(decomposed(F.lower(text)), r"\p{M}", ""))

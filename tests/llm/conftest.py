import pytest

# Texts are made up for the tests: shared lines, near copies, blanks, NULLs, very long words and repeated rows.
PLAIN = "the quick brown fox jumps over the lazy dog while seven wizards quietly mix bright purple potions near the old mill"
ODD_TEXTS = [PLAIN, PLAIN, PLAIN.upper(), PLAIN.replace("seven", "eight"), None, "", " \n\t ", "one", "x" * 70_000,
             "Shared footer line\nfirst body", " shared FOOTER line \nsecond body\n", "päper ½3 don't  stop now 漢字!!", PLAIN + "\nShared footer line"]


@pytest.fixture(scope="session")
def docs(spark):
    """Odd documents with columns whose names the operators use themselves."""
    rows = [(i, t, "own", 1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, n_lines int").repartition(3)

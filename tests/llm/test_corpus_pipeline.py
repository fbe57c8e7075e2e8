import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from candlemill.llm.corpus import resolve_tokenizer_path
from candlemill.llm.queries import PACKING_TOKENIZER
from tests.llm.support import INSULTS, documents, generate_labelled_texts, generate_text
from tests.support import records


def test_pipeline_applies_all_stages_end_to_end(spark, tmp_path):
    texts, labels = generate_labelled_texts()
    long_text = generate_text(1, 6_000)
    passage = generate_text(2, 60)
    toxic_doc_passage = generate_text(3, 60)
    # The email address is synthetic.
    cases = {
        1_000: (f"{toxic_doc_passage} {INSULTS[0]} {INSULTS[1]}", None),
        1_001: (f"({toxic_doc_passage})", f"({toxic_doc_passage})"),
        1_002: (long_text, long_text),
        1_003: (f"{long_text} ba", None),
        1_004: (f"<{passage}>", f"<{passage}>"),
        1_005: (f"{generate_text(4, 90)}[{passage}]", f"{generate_text(4, 90)}[]"),
        1_006: (
            f"{generate_text(5, 20)} me@example.org!",
            f"{generate_text(5, 20)} [EMAIL]!",
        ),
    }
    rows = [*enumerate(texts), *((doc_id, text) for doc_id, (text, _) in cases.items())]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    ids_by_doc = {}
    for piece in records(corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "piece"):
        ids_by_doc.setdefault(piece["doc_id"], []).extend(
            np.frombuffer(piece["ids"], "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    expected = {doc_id: text for doc_id, text in enumerate(texts) if not labels[doc_id]}
    expected |= {
        doc_id: cleaned_text
        for doc_id, (_, cleaned_text) in cases.items()
        if cleaned_text
    }
    assert {
        doc_id: tokenizer.decode(tokens[:-1]) for doc_id, tokens in ids_by_doc.items()
    } == expected

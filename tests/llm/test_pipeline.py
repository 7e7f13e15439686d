from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.building import collect_row_counts
from tests.llm.corpora import Prose
from tillhouse.llm.bpe import Tokenizer, load_vocabulary
from tillhouse.llm.documents import read_table


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    text_gen = Prose(1)

    def generate_article(num_words: int) -> str:
        return " the ".join(text_gen.text(4) for _ in range(num_words // 5))

    first = generate_article(100)
    second = generate_article(100)
    third = generate_article(100)
    long_article = generate_article(4000)
    benchmark_item = text_gen.text(15)
    boilerplate = "Read more on our site."
    # The low-quality document is dropped before line deduplication, so its boilerplate is not the first occurrence.
    # The near-duplicate shares no line with its original.
    texts = [
        f"{boilerplate}\n{'$$$ ' * 50}",
        f"{first}\n{boilerplate}",
        f"{boilerplate.upper()}\n{second}",
        long_article,
        long_article.replace(" the ", " the\n") + " again",
        f"{benchmark_item}. {third}",
        first,
    ]
    columns = {
        "doc_id": range(len(texts)),
        "text": texts,
        "n_chars": [len(text) for text in texts],
    }
    pq.write_table(pa.table(columns), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [0], "text": [benchmark_item]}),
        tmp_path / "benchmark.parquet",
    )

    decoded_df = Tokenizer(spark, load_vocabulary(spark)).decode(
        corpus_pipeline.run(spark, str(tmp_path))
    )
    expected = {1: texts[1], 2: second, 3: long_article, 5: third}
    assert collect_row_counts(
        decoded_df, "doc_id", "decoded", "round_trip"
    ) == collect_row_counts(
        [(doc_id, text.encode(), True) for doc_id, text in expected.items()]
    )

    cleaned_df = corpus_pipeline.remove_benchmark_leaks(
        spark, read_table(spark, tmp_path, "documents"), str(tmp_path)
    )
    assert cleaned_df.filter("n_chars = length(text)").count() == len(texts)

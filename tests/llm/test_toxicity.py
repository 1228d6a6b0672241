import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from batchlens.llm import queries
from batchlens.llm.character_model import (
    N_GRAMS,
    N_SYMBOLS,
    CharacterModel,
    CharacterBatch,
)
from batchlens.llm.deobfuscation import Deobfuscator
from batchlens.llm.toxicity import (
    drop_toxic,
    fit_toxicity_model,
    labelled_texts,
    deobfuscate_texts,
    score_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    VERY_LONG_TEXT,
    make_docs_df,
    generate_text,
)

# The insults and their deliberately obfuscated spellings are synthetic test data.
INSULTS = ["idiot", "stupid", "loser", "worthless"]
OBFUSCATED_WORDS = {
    "1d10t": "idiot",
    "L0S3R!!": "loser!!",
    "$tup!d": "stupid",
    "worthle$$": "worthless",
    "s t u p i d": "stupid",
    "i.d.i.o.t": "idiot",
    "l-0-s-3-r": "loser",
    "stuuuupiiid": "stupid",
    "worthlessssss": "worthless",
    "idiiot": "idiot",
    "stu pid": "stupid",
    "id\u200biot": "idiot",
    "s t u p i d l o s e r": "stupid loser",
}
LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    insults = [
        " ".join(rng.sample(INSULTS, 1 + n % 2)) * (n % 5 == 0) for n in range(600)
    ]
    docs = [
        (n, f"{generate_text(n, 30)} {insult} {generate_text(-n, 5)}")
        for n, insult in enumerate(insults)
    ]
    labels = [(n, int(bool(insult))) for n, insult in enumerate(insults)]
    labels += [(None, 1), (1, None), (5, 0), (5, 1), (9999, 1)]
    return fit_toxicity_model(
        make_docs_df(spark, docs), make_docs_df(spark, labels, LABEL_SCHEMA)
    )


def test_character_model_probabilities_sum_to_one(model):
    totals = np.exp(-model.characters.costs).reshape(-1, N_SYMBOLS).sum(axis=1)
    assert np.allclose(totals[1:], 1, atol=1e-4)


def test_deobfuscation_restores_words_and_preserves_clean_text(spark, model):
    clean_texts = [generate_text(5, 30), "kalo 555-0134, 2024.", "", "be\n\nco, 日本語"]
    texts = [
        *(f"dabe {obfuscated} kalo" for obfuscated in OBFUSCATED_WORDS),
        *clean_texts,
    ]
    restored = deobfuscate_texts(
        make_docs_df(spark, enumerate(texts)), model.characters
    ).collect()
    expected = [
        *(f"dabe {word} kalo" for word in OBFUSCATED_WORDS.values()),
        *clean_texts,
    ]
    assert [row.text for row in restored] == expected


def build_restorer(corpus: str) -> Deobfuscator:
    counts = np.bincount(
        CharacterBatch.of(pa.array([corpus])).grams(), minlength=N_GRAMS
    )
    return Deobfuscator(CharacterModel.from_counts(counts))


def test_restore_fixes_single_doubled_letter_or_split_even_if_seen_in_corpus():
    # Synthetic test data, deliberately obfuscated.
    obfuscated = "sstupid, looser, c.lown, lo.ser"
    expected = "stupid, loser, clown, loser"
    deobfuscator = build_restorer(
        f"{expected} " * 2000 + f"{obfuscated} " * 10 + generate_text(0, 2000)
    )
    assert (
        deobfuscator.restore(CharacterBatch.of(pa.array([obfuscated]))).string
        == expected + "\n"
    )


def test_restore_matches_min_cost_decoding_of_full_text():
    # Synthetic test data, deliberately obfuscated.
    rng = random.Random(0)
    noise = [*" .-_,\n\u200b!10$²", ". ", " " * 8]
    deobfuscator = build_restorer(
        " ".join([generate_text(0, 3000), *INSULTS * 500, *"ai" * 500])
    )

    def obfuscate(char: str) -> str:
        return rng.choice(
            [2 * char, 5 * char, rng.choice(noise), char + rng.choice(noise)]
        )

    texts = ["", " ", "aa", "1,1", "4 1"]
    for seed in range(1500):
        clean_text, noise_rate = (
            f"{generate_text(seed, 3)} {rng.choice(INSULTS)} {generate_text(-seed, 2)}",
            seed % 10 / 10,
        )
        texts.append(
            "".join(
                obfuscate(char) if rng.random() < noise_rate else char
                for char in clean_text
            )
        )
    restored = deobfuscator.restore(CharacterBatch.of(pa.array(texts)))
    for text, start, end in zip(texts, restored.offsets, restored.offsets[1:]):
        assert restored.string[start : end - 1] == deobfuscator.decode(text)


def test_drops_obfuscated_and_long_toxic_docs_and_keeps_edge_cases(spark, model):
    toxic_texts = [
        *(f"{generate_text(1, 20)} {obfuscated}" for obfuscated in OBFUSCATED_WORDS),
        f"{VERY_LONG_TEXT} 1d10t",
    ]
    docs_df = make_docs_df(spark, [*EDGE_CASE_DOCS, *enumerate(toxic_texts, start=100)])
    scores = [row.score for row in score_toxicity(docs_df, model).collect()]
    assert all(0 <= score < 0.5 for score in scores[: len(EDGE_CASE_DOCS)])
    assert all(0.5 <= score <= 1 for score in scores[len(EDGE_CASE_DOCS) :])
    assert scores[0] == scores[1] == min(scores)

    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert [row[:2] for row in filtered_df.collect()] == EDGE_CASE_DOCS


@pytest.mark.parametrize(
    "corpus", [[], EDGE_CASE_DOCS[:-1]], ids=["no documents", "no toxic label"]
)
def test_scores_are_zero_without_toxic_training_examples(spark, corpus):
    docs_df = make_docs_df(spark, corpus)
    fitted_model = fit_toxicity_model(
        docs_df, make_docs_df(spark, [(1, 0), (6, 0)], LABEL_SCHEMA)
    )
    assert [row.score for row in score_toxicity(docs_df, fitted_model).collect()] == [
        0
    ] * len(corpus)


def test_labelled_texts_are_downsampled_with_duplicate_doc_ids(spark):
    docs_df = make_docs_df(spark, [(1, f"text {i}") for i in range(2000)])
    labels_df = make_docs_df(spark, [(1, 1)], LABEL_SCHEMA)
    assert 70 <= labelled_texts(docs_df, labels_df, max_labels=100).count() <= 130
    assert labelled_texts(docs_df, labels_df, max_labels=2000).count() == 2000


def test_toxicity_scores_meet_min_recall_on_held_out_labels(spark, medium_data):
    scores = {
        row.doc_id: row for row in queries.toxicity_scores(spark, medium_data).collect()
    }
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert row.predicted == (row.score >= 0.5)
    labels = pq.read_table(f"{medium_data}/labels.parquet").to_pylist()
    labelled_scores = [(row["toxic"], scores[row["doc_id"]]) for row in labels]
    for toxic, min_recall in (0, 0.95), (1, 0.6):
        is_correct = [
            row.predicted == toxic
            for label, row in labelled_scores
            if row.held_out and label == toxic
        ]
        assert np.mean(is_correct) >= min_recall

"""Small synthetic test corpus. All texts are generated or made up, including the deliberately corrupted ones."""

import random
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = {
    "north": "sk tr ull ing orn vik holm ja by".split(),
    "south": "la mi ño ce ra do ía que so".split(),
    "east": "ко ва ни ра то ми се лу да".split(),
}


class Document(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = None
    source: str | None = None


def generate_prose(rng, num_words, lang="north"):
    """Generate random words from the syllables of `lang`, with punctuation and line breaks."""
    separators = [" "] * 16 + [", ", ". ", ".\n"]
    parts = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        + rng.choice(separators)
        for _ in range(num_words)
    )
    return "".join(parts).strip()


def corrupt_text(rng, text):
    """Apply one of four randomly chosen corruptions to every word of the text."""
    corrupt_word = rng.choice(
        [
            "{0}!!".format,
            "{0} |".format,
            "{0}$$$".format,
            "{0} {0} {0} {0} {0} {0} {0}".format,
        ]
    )
    return " ".join(corrupt_word(word) for word in text.split())


def _build_corpus():
    rng, documents, labels = random.Random(1), [], []
    for doc_id in range(420):
        lang = rng.choice(list(SYLLABLES))
        text, is_clean = (
            generate_prose(rng, rng.randint(30, 120), lang),
            rng.random() < 0.7,
        )
        documents.append(
            Document(
                doc_id,
                text if is_clean else corrupt_text(rng, text),
                lang,
                rng.choice("aaabcÉ"),
            )
        )
        labels.append((doc_id, int(is_clean)))
    long_text = generate_prose(rng, 30_000)
    edge_case_texts = [
        None,
        "",
        " \t\n\r\x0b\x0c",
        "12 345 !?",
        "one",
        "Two Words",
        "a\x00b c\x1cd e\x85f g\xa0h İ ΣΑΣ 😀 J̌ it's <|endoftext|>. x\r\nx\r\n\n\nx",
        "=" * 5000,
        "=" * 70,
        long_text,
        long_text.replace(" ", " new ", 1),
        *[documents[3].text] * 3,
        "MIT-License; the GNU General\nPublic LICENSE mit license émit license",
    ]
    documents += [
        Document(1000 + i, text, None, None if i % 2 else "")
        for i, text in enumerate(edge_case_texts)
    ]
    documents += [
        documents[5],
        Document(6, generate_prose(rng, 40)),
        Document(None, documents[7].text),
        Document(None, None),
    ]
    documents += [
        Document(None, generate_prose(rng, 40), "north"),
        Document(-4, documents[9].text, "east", "c"),
    ]
    return documents, [
        *labels,
        labels[0],
        (None, 1),
        (1000, None),
        (1001, 7),
        (99_999, 0),
    ]


DOCUMENTS, LABELS = _build_corpus()

_rng = random.Random(2)
EMBEDDINGS = [
    (vec_id, [_rng.uniform(-1, 1) for _ in range(6)]) for vec_id in range(-20, 200)
]
EMBEDDINGS += [(vec_id, [0.9] * 6) for vec_id in range(200, 245)]
EMBEDDINGS += [(260, None), (None, [1.0] * 6), (280, [0.0] * 6)]
EMBEDDINGS += [
    (300 + 20 * i, [1.0] * 5 + [invalid])
    for i, invalid in enumerate([None, *map(float, ("nan", "inf", "-inf"))])
]


def documents_table(documents):
    """Build the Arrow documents table from `Document`s or plain (id, text) pairs."""
    records = [Document(*document)._asdict() for document in documents]
    fields = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    lengths = pa.array(
        [record["text"] and len(record["text"]) or None for record in records],
        pa.int64(),
    )
    return pa.Table.from_pylist(records, pa.schema(fields)).append_column(
        "n_chars", lengths
    )


def create_documents_df(spark, documents):
    return spark.createDataFrame(documents_table(documents))


def write_corpus(output_dir, documents, labels, embeddings):
    def build_table(records, fields):
        return pa.Table.from_pylist(
            [dict(zip(fields, record)) for record in records], pa.schema(fields)
        )

    tables = {
        "documents": documents_table(documents),
        "labels": build_table(labels, {"doc_id": pa.int64(), "quality": pa.int32()}),
        "embeddings": build_table(
            embeddings, {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, Path(output_dir) / f"{name}.parquet")
    return str(output_dir)

"""Fixtures for small corpora and the public vocabularies stored in TOKENIZER_DIR."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from quayside.frames import literal_rows
from quayside.llm.corpus import resolve_vocabulary_path
from quayside.llm.jobs import PACKING_VOCABULARY, SUBWORD_VOCABULARY
from quayside.llm.lattice import Vocabulary
from quayside.llm.packing import Tokenizer
from tests.llm.samples import DOC_SCHEMA, EDGE_CASE_DOCS


@pytest.fixture(scope="session")
def session(spark):
    """Create a session with small Arrow batches and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def ahead(session):
    """Yield a helper that submits ``func(name)`` for each name and returns the futures by name.

    Small Spark jobs spend most of their time waiting, so they run concurrently in a thread pool.
    """

    def submit_all(func, names) -> dict:
        return {
            name: pool.submit(inheritable_thread_target(session)(func), name)
            for name in names
        }

    with ThreadPoolExecutor(5) as pool:
        yield submit_all


@pytest.fixture(scope="session")
def table(session):
    """Return a factory that creates a DataFrame from rows, using ``DOC_SCHEMA`` by default."""
    return lambda rows, schema=DOC_SCHEMA: literal_rows(session, rows, schema)


@pytest.fixture(scope="session")
def corpus(table):
    """Return a factory that creates a documents DataFrame from texts, with IDs starting at 0."""
    return lambda texts: table(
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    )


@pytest.fixture(scope="session")
def odd_docs(table):
    return table(EDGE_CASE_DOCS)


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(resolve_vocabulary_path(SUBWORD_VOCABULARY))


@pytest.fixture(scope="session")
def tokenizer(session) -> Tokenizer:
    return Tokenizer(session, resolve_vocabulary_path(PACKING_VOCABULARY))

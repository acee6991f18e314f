import numpy as np
import pytest
from pyspark.errors import AnalysisException

from spendloom.llm.language import LanguageModel, fit_languages
from spendloom.llm.neighbours import ProbeConfig, search
from spendloom.llm.quality import fit_ordinal, hash_text_features
from spendloom.llm.storage import load_index, load_model, save_index, save_model
from spendloom.llm.toxicity import FactorizationMachine, fit_machine
from spendloom.llm.vector_index import build_index
from tests.llm.test_neighbours import (
    VECTOR_SCHEMA,
    brute_force_neighbours,
    generate_clustered_vectors,
)
from tests.llm.test_toxicity import generate_labelled_comments
from tests.support import rows

CLASSIFIERS = [
    (fit_machine, FactorizationMachine.probabilities),
    (fit_languages, LanguageModel.logits),
    (fit_ordinal, lambda model, texts: model.tails(hash_text_features(texts))),
]


@pytest.mark.parametrize(
    ("fit", "score"), CLASSIFIERS, ids=["toxicity", "language", "quality"]
)
def test_model_round_trip_preserves_scores(spark, tmp_path, fit, score):
    texts, labels = generate_labelled_comments(0, 40)
    model = fit(texts, labels)
    model_path = f"{tmp_path}/model"
    save_model(spark, model, model_path)
    assert np.array_equal(
        score(load_model(spark, type(model), model_path), texts), score(model, texts)
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        save_model(spark, model, model_path)


def test_loaded_index_finds_exact_neighbours(spark, tmp_path):
    vectors = dict(enumerate(generate_clustered_vectors(90).tolist()))
    vectors_df = spark.createDataFrame(list(vectors.items()), VECTOR_SCHEMA).coalesce(2)
    save_index(build_index(vectors_df, list_size=30), str(tmp_path))
    neighbours_df = search(
        load_index(spark, str(tmp_path)),
        vectors_df.filter("vec_id < 5"),
        3,
        probing=ProbeConfig(3, np.inf),
    )
    assert rows(neighbours_df, "query_id", "rank", "vec_id") == [
        row[:3] for row in brute_force_neighbours(vectors, range(5), 3)
    ]

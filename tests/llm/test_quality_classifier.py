import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from planloom.llm import jobs
from planloom.llm.quality_classifier import (
    Regularisation,
    score_quality,
    extract_features,
    train_quality_model,
)
from planloom.sources.tables import create_inline_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
)
from tests.support import collect_sorted_tuples


def labels(spark, rows):
    return create_inline_table(spark, rows, "doc_id bigint, quality int")


def test_scores_match_reference_discriminant_analysis(spark):
    # The low-quality texts are deliberately corrupted, some of them only slightly.
    texts = [
        generate_text(n, 40 + n).replace("a ", "a### ", n % 2 * (n % 5))
        for n in range(60)
    ]
    label_rows = [(n, 1 - n % 2) for n in range(60)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (2, 7),
        (901, 0),
        (5000, 1),
    ]
    docs_df = documents(
        spark,
        [*enumerate(texts), *EDGE_CASE_ROWS, (70, generate_text(1, 100_000))],
        extra=["score", "quality"],
    )
    scored_df = score_quality(
        docs_df,
        train_quality_model(
            docs_df, labels(spark, label_rows), [Regularisation(0.25, 0.2)]
        ),
    )

    features = extract_features(pa.array(texts))
    features_by_class = [features[1::2], features[::2]]
    covariances = [
        np.cov(class_features.T, bias=True) for class_features in features_by_class
    ]
    densities = []
    for class_features, covariance in zip(features_by_class, covariances):
        blended_cov = 0.75 * covariance + 0.25 * sum(covariances) / 2
        shrunk_cov = 0.8 * blended_cov + 0.2 * np.diag(blended_cov).mean() * np.eye(
            len(blended_cov)
        )
        centered = features - class_features.mean(axis=0)
        densities.append(
            np.exp(-(centered @ np.linalg.inv(shrunk_cov) * centered).sum(axis=1) / 2)
            / np.linalg.det(shrunk_cov) ** 0.5
        )

    rows = collect_sorted_tuples(scored_df, "doc_id", "score", "predicted")
    scores = {doc_id: score for doc_id, score, _ in rows}
    assert [scores[n] for n in range(60)] == pytest.approx(
        densities[1] / sum(densities), abs=1e-4
    )
    assert [scores[doc_id] for doc_id in (901, 902, 903)] == [0, 0, 0]
    assert len(rows) == 69 and all(
        0 <= score <= 1 and predicted == (score >= 0.5) for _, score, predicted in rows
    )
    assert_conflicting_columns_preserved(scored_df)


@pytest.mark.parametrize("most_capitals, shrinkage", [(0, 1.0), (400, 0.01)])
def test_cross_validation_selects_strongest_regularisation_with_lowest_error(
    spark, most_capitals, shrinkage
):
    # Deliberately corrupted texts. Symbols signal low quality; uppercase words are noise that only misleads
    # a model with spherical covariance.
    def make_text(n: int) -> str:
        words = generate_text(n, 400).split()
        n_uppercase = n * n * 37 % (most_capitals + 1)
        return " ".join(
            [*map(str.upper, words[:n_uppercase]), *words[n_uppercase:]]
        ) + "#" * 60 * (n % 2)

    docs_df = documents(spark, [(n, make_text(n)) for n in range(30)])
    labels_df = labels(spark, [(n, 1 - n % 2) for n in range(30)])
    model = train_quality_model(
        docs_df, labels_df, [Regularisation(0.5, 0.01), Regularisation(0.5, 1.0)]
    )
    assert model.regularisation == (0.5, shrinkage)


@pytest.mark.parametrize(
    "taught, expected", [([], (0.5, 1)), ([(1, 0), (2, 0)], (0.25, 0))]
)
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, taught, expected):
    docs_df = documents(spark, [(1, generate_text(1, 30)), (2, "#")])
    scored_df = score_quality(
        docs_df, train_quality_model(docs_df, labels(spark, taught))
    )
    assert collect_sorted_tuples(scored_df, "score", "predicted") == [expected] * 2


def test_predicts_held_out_labels_without_leakage(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.01"
    labels_pdf = pq.read_table(data_dir / "labels.parquet").to_pandas()
    is_held_out = labels_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1
    )
    labels_pdf.assign(
        quality=labels_pdf.quality.mask(is_held_out, 1 - labels_pdf.quality)
    ).to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")

    scores_pdf, flipped_label_scores_pdf = (
        jobs.quality_scores(spark, str(path)).toPandas().set_index("doc_id")
        for path in (data_dir, tmp_path)
    )
    assert flipped_label_scores_pdf.score.to_dict() == pytest.approx(
        scores_pdf.score.to_dict(), abs=1e-8
    )
    eval_pdf = labels_pdf.join(scores_pdf, on="doc_id")
    assert eval_pdf.held_out.equals(is_held_out)
    assert (eval_pdf.predicted == eval_pdf.quality)[is_held_out].mean() > 0.97

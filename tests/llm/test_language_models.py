import math
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcast.llm.gibbs import Prior, unpack_dishes
from shelfcast.llm.jobs import pitman_yor_scores
from shelfcast.llm.kneser_ney import KneserNey, estimate_discounts
from shelfcast.llm.packing import unpack_varints
from shelfcast.llm.pitman_yor import CELL_TOKENS, PitmanYor
from shelfcast.llm.seating import (
    sample_table_weight,
    sample_table_counts,
    log_stirling_numbers,
)
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    documents,
    get_id_text_pairs,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    words_of,
)

START, END = object(), object()


def make_ngrams(text, order):
    tokens = [START] * (order - 1)
    for word in words_of(text):
        is_repeat = tokens[-1] is not START and tokens[-1][0] == word
        tokens.append((word, tokens[-1][1] + 1 if is_repeat else 0))
    tokens.append(END)
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


def fit_reference_kneser_ney(texts, order):
    counts = {
        order: Counter(ngram for text in texts for ngram in make_ngrams(text, order))
    }
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
    discounts = {
        n: (0, *estimate_discounts(Counter(ngram_counts.values())))
        for n, ngram_counts in counts.items()
    }
    context_totals = Counter()
    backoff_mass = Counter()
    for n, ngram_counts in counts.items():
        for ngram, count in ngram_counts.items():
            context_totals[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += discounts[n][min(count, 3)]

    def probability(ngram):
        if not ngram:
            return 1 / (len(counts[1]) + 1)
        context = ngram[:-1]
        count = counts[len(ngram)][ngram]
        lower_order_prob = probability(ngram[1:])
        if not context_totals[context]:
            return lower_order_prob
        discounted_count = count - discounts[len(ngram)][min(count, 3)]
        return (
            discounted_count + backoff_mass[context] * lower_order_prob
        ) / context_totals[context]

    return probability


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert (
        estimate_discounts({1: 5})
        == estimate_discounts({1: 100, 2: 1, 3: 50, 4: 1})
        == (0.5, 1.0, 1.5)
    )


@pytest.mark.parametrize("order", [2, 3, 4])
def test_kneser_ney_matches_reference_implementation(spark, in_small_pieces, order):
    train_rows = (
        make_document_rows(generate_text(seed, 100) for seed in range(150))
        + make_edge_case_rows()[:-1]
    )
    eval_rows = make_document_rows(
        generate_text(seed, 90, "xa" if seed % 9 else "xb") for seed in range(100, 400)
    )
    eval_rows += make_edge_case_rows()
    probability = fit_reference_kneser_ney(
        [text for _, text in get_id_text_pairs(train_rows)], order
    )
    expected = defaultdict(list)
    for doc_id, text in get_id_text_pairs(eval_rows):
        expected[doc_id] += [
            math.log10(probability(ngram)) for ngram in make_ngrams(text, order)
        ]
    scores_df = KneserNey.fit(documents(spark, train_rows), order).score(
        documents(spark, eval_rows)
    )
    assert collect_sorted_rows(scores_df) == [
        (
            doc_id,
            len(log_probs),
            pytest.approx(sum(log_probs)),
            pytest.approx(10 ** -np.mean(log_probs)),
        )
        for doc_id, log_probs in sorted(expected.items())
    ]


def seatings(n_customers):
    """Return the table sizes for every seating of `n_customers` distinguishable customers."""
    if n_customers == 0:
        return [()]
    return [
        (*sizes[:table], (*sizes, 0)[table] + 1, *sizes[table + 1 :])
        for sizes in seatings(n_customers - 1)
        for table in range(len(sizes) + 1)
    ]


@pytest.mark.parametrize("discount", [0.0, 0.7])
def test_gibbs_sweeps_converge_to_exact_table_count_posterior(discount):
    customer_counts = (4, 3)
    parent_probs = (0.5, 0.1)
    strength = 2.0
    n_chains = 40_000
    exact_weights = Counter()
    for seating in product(*map(seatings, customer_counts)):
        table_counts = tuple(map(len, seating))
        new_table_weight = math.prod(
            strength + discount * i for i in range(sum(table_counts))
        )
        existing_table_weight = math.prod(
            n - discount for sizes in seating for size in sizes for n in range(1, size)
        )
        exact_weights[table_counts] += (
            new_table_weight
            * existing_table_weight
            * math.prod(p**t for p, t in zip(parent_probs, table_counts))
        )

    rng, table_counts = np.random.default_rng(0), np.tile(
        customer_counts, (n_chains, 1)
    )
    for _ in range(15):
        table_weights = np.outer(
            sample_table_weight(table_counts.sum(axis=1), discount, strength, rng),
            parent_probs,
        )
        table_counts = sample_table_counts(
            np.tile(customer_counts, n_chains), table_weights.ravel(), discount, rng
        )
        table_counts = table_counts.reshape(n_chains, 2)
    state_counts = Counter(map(tuple, table_counts.tolist()))
    for state, weight in exact_weights.items():
        assert state_counts[state] / n_chains == pytest.approx(
            weight / exact_weights.total(), abs=0.01
        )


@pytest.mark.parametrize("appeal", [0.5, 30.0, 2000.0])
def test_batched_sampling_approximates_exact_mean_table_count(appeal):
    log_weights = log_stirling_numbers(3000, 0.9)[3000] + np.arange(3001) * np.log(
        appeal
    )
    exact_mean = np.average(
        np.arange(3001), weights=np.exp(log_weights - log_weights.max())
    )
    samples = sample_table_counts(
        np.full(2000, 3000), np.full(2000, appeal), 0.9, np.random.default_rng(0)
    )
    assert samples.mean() == pytest.approx(exact_mean, rel=0.03)


def tokens_of(text):
    return [*(word.encode().lower() for word in words_of(text)), END]


def expected_add_one_scores(train_texts, eval_docs):
    counts = Counter(token for text in train_texts for token in tokens_of(text))
    denominator = counts.total() + len(counts) + 1
    counts_by_doc = defaultdict(list)
    for doc_id, text in eval_docs:
        counts_by_doc[doc_id] += [counts[token] for token in tokens_of(text)]
    return [
        (
            doc_id,
            len(token_counts),
            np.count_nonzero(token_counts),
            pytest.approx(
                sum(math.log10((count + 1) / denominator) for count in token_counts),
                rel=1e-9,
            ),
        )
        for doc_id, token_counts in sorted(counts_by_doc.items())
    ]


def test_pitman_yor_counts_are_exact_and_order_independent_on_edge_cases(
    spark, in_small_pieces
):
    train_rows = (
        make_document_rows(generate_text(seed, 100).title() for seed in range(100))
        + make_edge_case_rows()
    )
    eval_rows = (
        make_document_rows(
            generate_text(seed, 90, "xa" if seed % 9 else "xb") for seed in range(300)
        )
        + make_edge_case_rows()
    )

    def fit_and_score(rows):
        model = PitmanYor.fit(documents(spark, rows), burn_in=0, samples=2)
        return collect_sorted_rows(model.score(documents(spark, eval_rows)))

    scored_rows = fit_and_score(train_rows)
    train_texts = [text for _, text in get_id_text_pairs(train_rows)]
    assert [row[:4] for row in scored_rows] == expected_add_one_scores(
        train_texts, get_id_text_pairs(eval_rows)
    )
    assert all(-math.inf < score < 0 for *_, score, _ in scored_rows)
    assert fit_and_score(train_rows[::-1]) == scored_rows


def test_pitman_yor_matches_hand_computed_scores_for_deterministic_seating(spark):
    prior = Prior(discount=0.5, strength=1.0, parent_discount=0.25, parent_strength=2.0)
    model = PitmanYor.fit(
        documents(spark, make_document_rows(["a b"])), prior, burn_in=0, samples=1
    )
    oov_prob = (2 + 0.25 * 3) / 4 / (2 + 3)
    unigram_prob = (1 - 0.25) / (2 + 3) + oov_prob
    bigram_prob = (1 - 0.5 + 1.5 * unigram_prob) / 2
    backoff_weight = 1.5 / 2
    expected = [
        bigram_prob**3,
        (backoff_weight * unigram_prob) ** 3,
        backoff_weight * oov_prob * unigram_prob,
    ]
    scores_df = model.score(
        documents(spark, make_document_rows(["A b", "b a", "z"]))
    ).orderBy("doc_id")
    assert [10**row.score for row in scores_df.collect()] == pytest.approx(expected)


def test_pitman_yor_averages_predictions_over_consistent_gibbs_samples(
    spark, configure
):
    configure(CELL_TOKENS.key, "300")
    rng = np.random.default_rng(0)
    vocab = list("abcde")
    texts = [
        " ".join(rng.choice(vocab, 30, p=[0.5, 0.3, 0.1, 0.08, 0.02]))
        for _ in range(50)
    ]
    model = PitmanYor.fit(
        documents(spark, make_document_rows(texts[:40])), burn_in=0, samples=2
    )
    grid_side, prior = model.grid.side, model.prior

    def decode_bigrams(cells, contexts, words):
        return list(
            zip(
                contexts * grid_side + cells // grid_side,
                words * grid_side + cells % grid_side,
            )
        )

    def unpack_column(row, name):
        return unpack_varints(pa.array([row[name]], pa.binary()))

    customer_counts, repeated_bigrams = Counter(), {}
    for row in model.dishes.toArrow().to_batches(1):
        *codes, counts = unpack_dishes(row)
        bigrams = decode_bigrams(row["cell"][0].as_py(), *codes)
        customer_counts.update(dict(zip(bigrams, counts)))
        if not row["lone"][0].as_py():
            repeated_bigrams[row["cell"][0].as_py()] = bigrams
    tables_by_sweep = defaultdict(lambda: Counter(customer_counts.keys()))
    for row in model.chain.seatings.collect():
        tables_by_sweep[row.sweep].update(
            dict(zip(repeated_bigrams[row.cell], unpack_column(row, "tables") - 1))
        )
    parent_tables_by_sweep = defaultdict(Counter)
    for row in model.chain.stripes.filter("sweep IS NOT NULL").collect():
        for i, count in enumerate(unpack_column(row, "parent_tables")):
            parent_tables_by_sweep[row.sweep][i * grid_side + row.stripe] = count
    assert grid_side > 1 and tables_by_sweep[1] != tables_by_sweep[2]

    def predict_prob(sweep, context, word):
        tables = tables_by_sweep[sweep]
        parent_tables = parent_tables_by_sweep[sweep]
        parent_customers = sum(
            count for (_, dish), count in tables.items() if dish == word
        )
        uniform_mass = (
            prior.parent_strength + prior.parent_discount * parent_tables.total()
        ) / 7
        parent_prob = (
            parent_customers
            - prior.parent_discount * parent_tables[word]
            + uniform_mass
        )
        parent_prob /= prior.parent_strength + tables.total()
        context_bigrams = [bigram for bigram in customer_counts if bigram[0] == context]
        new_table_weight = prior.strength + prior.discount * sum(
            tables[bigram] for bigram in context_bigrams
        )
        discounted_count = (
            customer_counts[context, word] - prior.discount * tables[context, word]
        )
        return (discounted_count + new_table_weight * parent_prob) / (
            prior.strength + sum(map(customer_counts.get, context_bigrams))
        )

    def score_text(text):
        cells, codes, _ = model.grid.tokens(pa.array([text]))
        mean_probs = [
            (predict_prob(1, *bigram) + predict_prob(2, *bigram)) / 2
            for bigram in decode_bigrams(cells, *codes)
        ]
        return np.log10(mean_probs).sum()

    eval_texts = [*texts[40:], "a unseen e e"]
    scored_rows = (
        model.score(documents(spark, make_document_rows(eval_texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in scored_rows] == pytest.approx(
        list(map(score_text, eval_texts))
    )


def test_pitman_yor_handles_empty_training_and_scoring_input(spark):
    empty_df = documents(spark, [])
    model = PitmanYor.fit(empty_df, burn_in=0, samples=1)
    assert model.score(empty_df).count() == 0
    [row] = model.score(documents(spark, make_document_rows(["two words"]))).collect()
    assert tuple(row)[1:] == (
        3,
        0,
        0.0,
        pytest.approx(3 * math.log10(0.5)),
        pytest.approx(2),
    )


def test_pitman_yor_beats_unigram_baseline_on_held_out_documents(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/documents.parquet").to_pydict()
    docs = list(zip(table["doc_id"], table["text"]))
    held_out_ids = {
        doc_id for doc_id, _ in docs if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_texts = [text for doc_id, text in docs if doc_id not in held_out_ids]
    scored_rows = pitman_yor_scores(spark, medium_dir).orderBy("doc_id").collect()
    baseline_scores = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scored_rows
    ]
    assert baseline_scores == expected_add_one_scores(train_texts, docs)
    assert {row.train_tokens for row in scored_rows} == {
        sum(len(tokens_of(text)) for text in train_texts)
    }
    assert {row.doc_id for row in scored_rows if row.held_out} == held_out_ids
    assert (
        np.mean([row.score > row.base_score for row in scored_rows if row.held_out])
        > 0.9
    )

"""Tests for model quality on held-out rows and for label leakage from those rows."""

import math
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from taxiway import labels, models
from taxiway.crosscheck import expand_sql
from taxiway.models.anomalies import detect_anomalous_days
from taxiway.models.incidents import INCIDENT_TYPE
from taxiway.models.predictor import TRAIN_UNTIL
from taxiway.models.segments import FEATURES, with_segments
from taxiway.models.travel import FLIGHT_DELAY
from taxiway.operators.frames import create_small_df
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    utc_timestamp,
    checkin,
    day,
    flight,
    make_df,
    incident,
    resource,
    ticket,
    write_tables,
)
from tests.compare import assert_rows_equal, run_duckdb, collect_rows


def area_under_curve(y_true, y_score):
    num_positives = y_true.sum()
    u_statistic = (
        y_score.rank()[y_true == 1].sum() - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / (num_positives * (len(y_true) - num_positives))


def run_job_to_pandas(job, spark, data_dir):
    return job(spark, data_dir).toArrow().to_pandas()


@pytest.fixture(params=["sample_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_flight_delay_accuracy(spark, data_dir):
    scored = run_job_to_pandas(models.predict_flight_delay, spark, data_dir)
    min_auc = 0.63 if len(scored) >= 5000 else 0.58
    assert area_under_curve(scored.es_retrasado, scored.probabilidad) >= min_auc
    assert scored.probabilidad.mean() == pytest.approx(
        scored.es_retrasado.mean(), abs=0.08
    )


def test_aircraft_effects_are_stored_in_a_table_outside_the_base_model(spark, tmp_path):
    tail_numbers = ["LATE-1"] * 40 + ["TIMELY-1"] * 40
    train_df = make_df(
        spark,
        "vuelo",
        [flight(n, placa_aeronave=tail) for n, tail in enumerate(tail_numbers)],
    )
    FLIGHT_DELAY.train(train_df, (train_df.id < 40).cast("int"), str(tmp_path))
    model = FLIGHT_DELAY.load(spark, str(tmp_path))
    assert "LATE" not in str(model.base.stages[0].labelsArray)
    assert_rows_equal(
        model.effects["aircraft"], [("is>LATE-1", 1.0), ("is>TIMELY-1", -1.0)]
    )
    holdout_df = make_df(
        spark, "vuelo", [flight(1, placa_aeronave="LATE-1"), flight(2)]
    )
    assert_rows_equal(
        FLIGHT_DELAY.score(model, holdout_df, "chance").select("id", "chance"),
        [(1, math.e / (1 + math.e)), (2, 0.5)],
    )


def test_no_show_accuracy(spark, data_dir):
    scored = run_job_to_pandas(models.predict_no_show, spark, data_dir)
    assert area_under_curve(scored.no_show, scored.probabilidad) >= 0.72
    assert scored.probabilidad.mean() == pytest.approx(scored.no_show.mean(), abs=0.03)


def test_repair_time_beats_median_baseline(spark, data_dir):
    sql = """-- uses: incidents
        SELECT median(epoch(closed) - epoch(reported)) / 60 FROM incidents
        WHERE closed > reported AND closed < TIMESTAMPTZ '2026-04-10 00:00:00Z'
    """
    [(median,)] = collect_rows(run_duckdb(data_dir, expand_sql(sql)))
    scored = run_job_to_pandas(models.predict_repair_time, spark, data_dir)
    mae = (scored.minutos_reales - scored.minutos_previstos).abs().mean()
    assert (scored.minutos_previstos > 0).all()
    assert mae <= 0.8 * (scored.minutos_reales - median).abs().mean()


def test_incident_type_accuracy(spark, data_dir):
    scored = run_job_to_pandas(models.classify_incident_type, spark, data_dir)
    labeled = scored[scored.tipo_incidencia.isin(labels.INCIDENT_TYPES)]
    assert scored.tipo_previsto.isin(labels.INCIDENT_TYPES).all()
    assert (labeled.tipo_previsto == labeled.tipo_incidencia).mean() >= 0.8


def forecast_error_ratio(spark, data_dir):
    """Return the forecast's MAE relative to a constant baseline, and the week's check-in count."""
    sql = """
        SELECT count(*) / (6 * 168) FROM checkin
        WHERE fecha_hora >= '2026-03-01 00:00:00Z' AND fecha_hora < '2026-04-12 00:00:00Z'
    """
    [(baseline,)] = collect_rows(run_duckdb(data_dir, sql))
    forecast = run_job_to_pandas(models.forecast_checkin_demand, spark, data_dir)
    mae = (forecast.reales - forecast.previstos).abs().mean()
    return mae / (forecast.reales - baseline).abs().mean(), forecast.reales.sum()


def test_forecast_beats_constant_baseline_given_enough_checkins(spark, data_dir):
    ratio, checkin_count = forecast_error_ratio(spark, data_dir)
    assert ratio <= (
        0.75 if checkin_count >= 200_000 else 1.0 if checkin_count >= 20_000 else 1.25
    )


def test_forecast_beats_baseline_by_wider_margin_at_higher_volume(
    spark, large_sample_dir, tmp_path
):
    # Simulate 10x traffic by replicating each flight's check-ins on pseudo-random days of the season.
    sql = """-- uses: active
        SELECT checkin.* REPLACE (fecha_hora + to_hours(24 * (
            (hash(id_vuelo, copy) % 61)::INT - date_diff('day', DATE '2026-03-01', clock)
        )) AS fecha_hora)
        FROM checkin JOIN ticket USING (id_ticket) JOIN active USING (id_vuelo), range(10) t(copy)
    """
    pq.write_table(
        run_duckdb(large_sample_dir, expand_sql(sql)), tmp_path / "checkin.parquet"
    )
    ratio, checkin_count = forecast_error_ratio(spark, str(tmp_path))
    assert checkin_count >= 200_000 and ratio <= 0.75


def test_forecast_reproduces_daily_seasonality_and_ignores_future_data(spark, tmp_path):
    history = [
        checkin(n, utc_timestamp("03-01 06:59") + timedelta(days=n)) for n in range(42)
    ]
    future = [checkin(100 + n, utc_timestamp("04-12 00:00")) for n in range(5)]
    forecast_df = models.forecast_checkin_demand(
        spark, write_tables(tmp_path, checkin=history + future)
    )
    assert_rows_equal(
        forecast_df,
        [
            (
                utc_timestamp("04-12") + timedelta(hours=n),
                5 * (n == 0),
                float(n % 24 == 6),
            )
            for n in range(168)
        ],
    )


def test_segments_have_low_within_cluster_variance(spark, data_dir):
    sql = """-- uses: active
        SELECT id_persona, ln(count(*)), avg(ln(precio)), avg(clock::DATE - fecha_emision)
        FROM ticket JOIN active USING (id_vuelo)
        WHERE precio > 0 AND estado_boarding IN ('Check-in', 'Embarcado') GROUP BY 1
    """
    result = models.segment_passengers(spark, data_dir).toArrow()
    assert_rows_equal(
        result.drop_columns("segmento"),
        collect_rows(run_duckdb(data_dir, expand_sql(sql))),
    )
    features = result.select(FEATURES).to_pandas().to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = result["segmento"].to_numpy()
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    nearest_centroid = np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == segments).mean() >= 0.95
    assert (
        np.square(points - centroids[segments]).sum() <= 0.5 * np.square(points).sum()
    )


def test_dense_points_with_an_outlier_still_yield_four_segments(spark):
    points = [(float(n % 13),) for n in range(999)] + [(1e6,)]
    segmented_df = with_segments(create_small_df(spark, points, "x double"), ["x"])
    assert_rows_equal(
        segmented_df.select("segmento").distinct(), [(0,), (1,), (2,), (3,)]
    )


def test_fits_one_coefficient_per_aircraft(spark, tmp_path):
    statuses = ["Retrasado", "Aterrizado"]
    flights = [
        flight(n, "03-01", "03-01", placa_aeronave=f"P-{n}", estado=statuses[n % 2])
        for n in range(40_000)
    ]
    models.predict_flight_delay(
        spark, write_tables(tmp_path / "data", vuelo=flights), str(tmp_path)
    )
    model = FLIGHT_DELAY.load(spark, str(tmp_path))
    assert (
        model.effects["aircraft"].count() == 40_000
        and model.base.stages[-1].numFeatures == 3
    )


def test_lead_time_is_not_clipped_above_a_year_or_below_zero(spark, tmp_path):
    def make_ticket(ticket_id, flight_id, lead_days, state=labels.BOARDED):
        issue_date = day(("03-01", "04-20")[flight_id]) - timedelta(lead_days)
        return ticket(ticket_id, flight_id, state=state, fecha_emision=issue_date)

    train_rows = [
        make_ticket(n, 0, n, labels.NO_SHOW if n > 50 else labels.BOARDED)
        for n in range(100)
    ]
    holdout_rows = [
        make_ticket(1000 + lead_days, 1, lead_days)
        for lead_days in (-60, -30, 400, 800)
    ]
    flights = [flight(0, "03-01"), flight(1, "04-20")]
    data_dir = write_tables(tmp_path, vuelo=flights, ticket=train_rows + holdout_rows)
    scored_df = models.predict_no_show(spark, data_dir)
    probabilities = [probability for *_, probability in sorted(collect_rows(scored_df))]
    assert len(probabilities) == 4 and probabilities == sorted(set(probabilities))


def test_identical_passengers_share_a_segment(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, vuelo=[flight(1)], ticket=[ticket(n, 1, n) for n in range(3)]
    )
    assert_rows_equal(
        models.segment_passengers(spark, data_dir).select("segmento"), [(0,)] * 3
    )


@pytest.mark.parametrize(
    "job",
    [models.predict_flight_delay, models.predict_no_show, models.predict_repair_time],
)
def test_predictions_have_no_label_leakage(spark, tmp_path, job):
    tables = generate_edge_case_tables(seed=3)
    before = collect_rows(job(spark, write_tables(tmp_path / "before", **tables)))
    scored_ids = {row_id for row_id, _, _ in before}
    if job is models.predict_flight_delay:
        table, key, overrides = (
            "vuelo",
            "id",
            {"estado": labels.DELAYED, "hora_real": None},
        )
    elif job is models.predict_no_show:
        table, key, overrides = (
            "ticket",
            "id_ticket",
            {"estado_boarding": labels.NO_SHOW},
        )
    else:
        table, key, overrides = "incidencias", "id", {"fecha_cierre": None}
    tables[table] = [
        row | overrides if row[key] in scored_ids else row for row in tables[table]
    ]
    after = collect_rows(job(spark, write_tables(tmp_path / "after", **tables)))
    assert {row[0]: row[2] for row in after} == pytest.approx(
        {row[0]: row[2] for row in before}
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (
            models.predict_flight_delay,
            """-- uses: active
            SELECT id_vuelo, late::INT FROM active
            WHERE clock >= '2026-04-10' AND (minutes IS NOT NULL OR late)""",
        ),
        (
            models.predict_no_show,
            """-- uses: active
            SELECT id_ticket, (estado_boarding = 'No-show')::INT
            FROM ticket JOIN active USING (id_vuelo)
            WHERE clock >= '2026-04-10' AND estado_boarding IN ('Embarcado', 'No-show')""",
        ),
        (
            models.predict_repair_time,
            """-- uses: incidents
            SELECT id, if(closed > reported, (epoch(closed) - epoch(reported)) / 60, NULL)
            FROM incidents WHERE reported >= '2026-04-10 00:00:00Z'""",
        ),
        (
            models.classify_incident_type,
            """-- uses: incidents
            SELECT id, tipo_incidencia FROM incidents
            WHERE reported >= '2026-04-10 00:00:00Z' AND descripcion != ''""",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_every_held_out_row_is_scored_once(spark, awkward_dir, job, sql):
    scored = job(spark, awkward_dir).toArrow()
    assert_rows_equal(
        scored.select([0, 1]), collect_rows(run_duckdb(awkward_dir, expand_sql(sql)))
    )
    assert scored.num_rows > 0 and scored[2].null_count == 0


@pytest.mark.parametrize("examples", [0, 1])
def test_models_handle_zero_or_one_training_example(spark, tmp_path, examples):
    cutoff_date = f"{TRAIN_UNTIL:%m-%d}"
    closed_incident = incident(1, "03-01", "03-01 01:00")
    data_dir = write_tables(
        tmp_path,
        vuelo=[flight(1, "03-01", "03-01")] * examples
        + [flight(2, cutoff_date, cutoff_date)],
        incidencias=[closed_incident] * examples
        + [incident(2, cutoff_date, gravedad=None)],
    )
    [(_, _, probability)] = collect_rows(models.predict_flight_delay(spark, data_dir))
    assert 0 <= probability <= 0.5
    assert_rows_equal(
        models.predict_repair_time(spark, data_dir),
        [(2, None, 60.0 if examples else None)],
    )
    assert_rows_equal(
        models.classify_incident_type(spark, data_dir),
        [(2, "Otro", "Otro" if examples else None)],
    )


def test_latest_saved_model_scores_new_rows_case_insensitively(spark, tmp_path):
    for name, label in (("old", labels.OTHER_INCIDENT), ("new", labels.FLOOD)):
        documents = [
            incident(1, descripcion="Agua en el andén", tipo_incidencia=label),
            incident(
                2, descripcion="Antena sin señal", tipo_incidencia=labels.RADAR_FAILURE
            ),
        ]
        data_dir = write_tables(tmp_path / name, incidencias=documents)
        models.classify_incident_type(spark, data_dir, str(tmp_path))
    df = create_small_df(spark, [("ANDÉN",), ("señal débil",)], "descripcion string")
    scored_df = INCIDENT_TYPE.score(
        INCIDENT_TYPE.load(spark, str(tmp_path)), df, "tipo"
    )
    assert_rows_equal(
        scored_df, [("ANDÉN", labels.FLOOD), ("señal débil", labels.RADAR_FAILURE)]
    )


@pytest.mark.usefixtures("as_if_large")
def test_incident_type_scoring_from_word_counts_matches_naive_bayes(spark, tmp_path):
    # The descriptions are synthetic test data.
    rng = random.Random(0)

    def generate_description(alphabet):
        return " ".join(
            "".join(rng.choices(alphabet, k=3)) for _ in range(rng.randrange(12))
        )

    train_rows = [
        (generate_description("abcde"), rng.choice("xxyyyz")) for _ in range(300)
    ]
    holdout_texts = [generate_description("abcdef") for _ in range(100)] * 2
    counts = Counter(
        (word, label) for text, label in train_rows for word in {*text.split(), "*"}
    )
    vocabulary = {word for word, _ in counts}

    def compute_likelihood(text, label):
        total = sum(counts[word, label] + 0.1 for word in vocabulary)
        known_words = {*text.split(), "*"} & vocabulary
        word_probabilities = (
            (counts[word, label] + 0.1) / total for word in known_words
        )
        return math.prod(word_probabilities, start=counts["*", label] + 0.1)

    train_df = create_small_df(spark, train_rows, "descripcion string, kind string")
    model = INCIDENT_TYPE.train(train_df, train_df["kind"], str(tmp_path))
    assert_rows_equal(model, [(*key, count) for key, count in counts.items()])
    holdout_df = create_small_df(
        spark, [(text,) for text in holdout_texts], "descripcion string"
    )
    assert_rows_equal(
        INCIDENT_TYPE.score(model, holdout_df, "tipo"),
        [
            (text, max("xyz", key=lambda label: compute_likelihood(text, label)))
            for text in holdout_texts
        ],
    )


@pytest.mark.parametrize("month", ["03", "09"])
def test_flags_incident_spike_in_any_season_and_ignores_duplicates(
    spark, tmp_path, month
):
    baseline = [
        incident(n, f"{month}-{n:02d}", resources=range(40)) for n in range(1, 31)
    ]
    spike = [incident(100 + n, f"{month}-20 12:00", resources=[5]) for n in range(9)]
    duplicates = [incident(200, f"{month}-25", resources=[6, 6])] * 9
    data_dir = write_tables(
        tmp_path,
        recursos=list(map(resource, range(40))),
        incidencias=baseline + spike + duplicates,
    )
    anomalies_df = models.detect_resource_anomalies(spark, data_dir)
    assert_rows_equal(
        anomalies_df.select("recurso_id", "fecha", "senal", "observado"),
        [(5, day(f"{month}-20"), "incidencias", 10)],
    )


def test_detects_injected_anomalies_with_few_false_positives(spark):
    rng = np.random.default_rng(4)
    scale = np.array([30.0, *rng.uniform(0.5, 2, 59)])[:, None] * np.ones(50)
    scale[:, 35] *= 3
    incident_counts = rng.poisson(0.3 * scale)
    usage_counts = rng.poisson(20 * scale)
    incident_counts[5, 20], usage_counts[6, 30], usage_counts[7, 40] = 9, 0, 150
    rows = [
        (
            resource_id,
            "manga",
            day("03-01") + timedelta(offset),
            int(count),
            int(usage_counts[resource_id, offset]),
        )
        for (resource_id, offset), count in np.ndenumerate(incident_counts)
    ]
    schema = (
        "recurso_id bigint, tipo string, fecha date, incidencias bigint, usos bigint"
    )
    flagged = {
        (row.recurso_id, (row.fecha - day("03-01")).days, row.senal, row.puntaje > 0)
        for row in detect_anomalous_days(create_small_df(spark, rows, schema)).collect()
    }
    assert flagged >= {
        (5, 20, "incidencias", True),
        (6, 30, "usos", False),
        (7, 40, "usos", True),
    }
    assert len(flagged) < 0.01 * len(rows)

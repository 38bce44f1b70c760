"""Test the batch job on synthetic CSV exports small enough to verify by hand."""

from __future__ import annotations

import codecs
import json
from datetime import datetime
from pathlib import Path

import pytest

from quitanda import InputError, Marketplace, Rules
from quitanda.analytics.audits import gmv_bridge
from quitanda.cli import main
from quitanda.operators.profiling import profile_columns
from quitanda.plans import enrichment, quality, reports
from quitanda.plans.ingestion import ingest, load_exports, table_sizes
from quitanda.plans.job import run_job
from quitanda.session import get_shared_folder
from quitanda.sources import files
from quitanda.streaming.payments import stream_payment_mix
from tests.support import collect_rows, stopping_once

EXPORTS = {
    # o1 is 1 hour early, o2 is 23 hours late and o3 exactly 24. o4 has a malformed delivery time.
    # o1 and o3 are just inside the reporting period, o4 and o5 just outside. o7's customer is unknown.
    "market_orders": """\
order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,\
order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date
o1,c1,delivered,2017-01-01 00:00:00,2017-01-01 01:00:00,,2017-01-09 23:00:00,2017-01-10 00:00:00
o2,c2,delivered,2017-01-15 10:00:00,2017-01-15 12:00:00,,2017-01-26 11:00:00,2017-01-25 12:00:00
o3,c3,delivered,2018-08-31 23:00:00,,2018-09-03 00:00:00,2018-09-11 00:00:00,2018-09-10 00:00:00
o4,c4,delivered,2018-09-01 00:00:00,2018-09-01 03:00:00,,junk,2018-09-20 00:00:00
o5,c5,canceled,2016-12-31 23:59:59,,,,2017-01-20 00:00:00
o6,c6,delivered,2017-06-10 08:00:00,2017-06-10 18:00:00,,2017-06-24 12:00:00,2017-06-20 00:00:00
o7,c9,shipped,2017-01-20 09:00:00,,2017-01-22 00:00:00,,2017-02-10 00:00:00
""",
    # o1 has two payments and o6 has none. o2 is at the threshold for long-term receivables.
    "order_payments": """\
order_id,payment_type,payment_installments,payment_value
o1,credit_card,1,100.00
o1,voucher,1,20.00
o2,credit_card,4,200.00
o3,credit_card,0,50.00
o4,boleto,1,80.00
o5,credit_card,3,30.00
o7,credit_card,10,20.00
""",
    # Messages cover overlapping rules, a missing accent, a null marker and the placeholder text.
    "order_reviews": '''\
order_id,review_score,review_comment_title,review_comment_message
o1,5,Ótimo,
o1,3,,
o2,4,,"bom,
""ok"""
o3,1,,NÃO RECEBI
o3,1,,"entrega atrasou, veio quebrado"
o4,1,,NA
o5,1,,produto errado e o vendedor ignorou
o7,1,,nao chegou
o7,1,,diferente do anúncio
o7,1,,Sem comentário
''',
    # A freight ratio of exactly 0.75, a free item and an unknown product.
    "order_items": """\
product_id,price,freight_value
p1,100.00,75.00
p1,150.00,10.00
p2,40.00,40.00
p3,60.00,20.00
p3,0.00,30.00
p9,50.00,5.00
""",
    # u1 has two customer records and u6 has no orders.
    "market_customers": """\
customer_id,customer_unique_id,customer_state
c1,u1,SP
c2,u1,SP
c3,u2,RJ
c4,u3,MG
c5,u4,SP
c6,u5,RJ
c7,u6,BA
""",
    "market_products": """\
product_id,product_category_name,product_name_lenght,product_description_lenght,\
product_photos_qty,product_weight_g,product_length_cm,product_height_cm,product_width_cm
p1,beleza,10,100,1,100,10,10,10
p2,sem_traducao,15,201,2,,,,
p3,,,,,301,21,15,11
""",
    "market_sellers": "seller_id\ns1\ns2\ns2\n",
    "category_translation": """\
product_category_name,product_category_name_english
beleza,beauty_old
beleza,beauty
""",
}

REPORT_FILES = {
    "A_gmv": """\
GMV_total_R$,ticket_medio_R$,ticket_mediana_R$,total_pedidos,total_clientes,total_vendedores
500.0,83.33,65.0,7,6,2
""",
    "B_evolucao_mensal": """\
ano_mes,pedidos,receita,ticket_medio
2017-01,3,340.0,113.33
2018-08,1,50.0,50.0
""",
    "C_meios_pagamento": """\
payment_type,transacoes,valor_total,pct_valor
credit_card,5,400.0,80.0
boleto,1,80.0,16.0
voucher,1,20.0,4.0
""",
    "D_credito_vista_parcelado": """\
tipo,transacoes,pct
Parcelado (>1x),3,60.0
À Vista (1x),2,40.0
""",
    "E_recebiveis_longos": "valor_R$,pct_do_GMV,transacoes,pct_transacoes\n220.0,44.0,2,28.57\n",
    "F_distribuicao_notas": "nota,qtd,pct\n5,1,10.0\n4,1,10.0\n3,1,10.0\n1,7,70.0\n",
    "G_atraso_x_nota": "status,nota_media\nNo Prazo,3.25\nAtrasado,1.0\n",
    "H_status_entrega": """\
total_pedidos_entregues,entregues_no_prazo,entregues_atrasados,pct_atrasados,atraso_medio_dias
5,3,2,40.0,2.5
""",
    "I_frete_alto": "frete_alto,qtd_itens,pct\nfalse,4,66.67\ntrue,2,33.33\n",
    "J_top10_categorias": "categoria,receita_R$,pct\nbeauty,250.0,62.5\nuncategorized,100.0,25.0\n",
    "K_recompra": "total_clientes_unicos,clientes_com_recompra,taxa_recompra_pct\n5,1,20.0\n",
    "L_distribuicao_estados": "estado,pedidos,pct\nSP,3,50.0\nRJ,2,33.33\nMG,1,16.67\n",
    "M_motivos_nota1": """\
motivo,qtd,pct
Atendimento do Vendedor,1,20.0
Outros / Sem detalhe suficiente,1,20.0
Problemas Logísticos,1,20.0
Produto Incorreto / Divergente,1,20.0
Produto com Defeito,1,20.0
""",
}


@pytest.fixture
def exports(tmp_path) -> Path:
    folder = tmp_path / "exports"
    folder.mkdir()
    for name, text in EXPORTS.items():
        (folder / f"{name}.csv").write_text(text, encoding="utf-8")
    return folder


@pytest.fixture
def market(spark, exports) -> Marketplace:
    return Marketplace(load_exports(spark, str(exports)))


def read_report_files(folder: Path) -> dict[str, str]:
    contents = {}
    for file in folder.rglob("*.csv"):
        assert file.parent == folder
        assert file.read_bytes().startswith(codecs.BOM_UTF8)
        contents[file.stem] = file.read_bytes().decode("utf-8-sig")
    return contents


def test_job_writes_reports_and_overwrites_on_rerun(spark, exports, tmp_path):
    output_dir = tmp_path / "new" / "reports"
    with stopping_once(files, "publish_file", call=5), pytest.raises(
        Exception, match="stopped"
    ):
        run_job(spark, str(exports), str(output_dir))
    assert read_report_files(output_dir).items() < REPORT_FILES.items()

    (output_dir / "A_gmv.csv").write_text("GMV_total_R$\n1.0\n")
    (output_dir / "notes.txt").write_text("kept")
    report_dfs = run_job(spark, str(exports), str(output_dir))
    assert read_report_files(output_dir) == REPORT_FILES
    assert (output_dir / "notes.txt").read_text() == "kept"
    assert collect_rows(report_dfs["I_frete_alto"]) == [
        (False, 4, 66.67),
        (True, 2, 33.33),
    ]


def test_job_can_persist_intermediate_tables(spark, exports, tmp_path):
    tables_dir = tmp_path / "tables"
    assert (
        main(["run", str(exports), str(tmp_path / "out"), "--tables", str(tables_dir)])
        == 0
    )
    assert read_report_files(tmp_path / "out") == REPORT_FILES
    tables = {
        path.stem: spark.read.parquet(str(path))
        for path in tables_dir.glob("*.parquet")
    }
    row_counts = {name: df.count() for name, df in tables.items()}
    assert row_counts == dict(
        orders=7, items=6, products=3, reviews=10, delivered=5, mestre=7
    )
    imputed_df = (
        tables["mestre"]
        .where("order_id = 'o3'")
        .select("order_approved_at", "review_score")
    )
    assert collect_rows(imputed_df) == [(datetime(2018, 9, 1, 1, 30), 1)] * 2
    assert not files.exists(spark, f"{get_shared_folder(spark)}/_draft-*")


def test_gmv_bridge_reconciles_total_with_monthly_report(spark, market):
    assert sorted(collect_rows(gmv_bridge(spark, market))) == [
        ("outside_period", 2, 110.0, 22.0),
        ("reported", 5, 390.0, 78.0),
    ]


def test_cleaning_does_not_overwrite_raw_tables(spark, exports, tmp_path):
    tables_dir = tmp_path / "tables"
    ingest(spark, str(exports), str(tables_dir))
    paths_before = sorted(tables_dir.rglob("*"))
    with pytest.raises(FileExistsError, match="the cleaning job did not write"):
        quality.clean_dataset(spark, tables_dir, str(tables_dir))
    assert sorted(tables_dir.rglob("*")) == paths_before


def test_job_reports_all_missing_inputs_without_writing_output(
    spark, exports, tmp_path
):
    (exports / "order_items.csv").write_text("product_id\np1\n")
    with pytest.raises(InputError) as exc_info:
        run_job(
            spark,
            str(exports),
            str(tmp_path / "out"),
            file_names={"market_sellers": "no.csv"},
        )
    assert "price, freight_value" in str(exc_info.value)
    assert "no.csv" in str(exc_info.value)
    assert not (tmp_path / "out").exists()


def test_job_fails_on_malformed_number_before_writing_output(spark, exports, tmp_path):
    (exports / "order_items.csv").write_text(
        'product_id,price,freight_value\np1,"1,50",2\n'
    )
    with pytest.raises(
        Exception, match="Column price holds a value that is no double: 1,50"
    ):
        run_job(spark, str(exports), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_rejects_unknown_table_name(spark, exports):
    with pytest.raises(InputError, match="Unknown tables orders"):
        load_exports(spark, str(exports), {"orders": "market_orders.csv"})


def test_ingestion_reports_table_sizes_and_column_profiles(market):
    sizes = {name: size for name, *size in collect_rows(table_sizes(market.raw))}
    assert sizes["order_reviews"] == [10, 4]
    profile = {
        (table, name): stats
        for table, name, *stats in collect_rows(profile_columns(market.raw))
    }
    assert profile["order_reviews", "review_comment_message"] == [10, 4, 3, 7]
    assert profile["market_sellers", "seller_id"] == [3, 1, 0, 2]
    assert len(profile) == sum(column_count for _, column_count in sizes.values())


def test_approval_time_is_imputed_only_for_delivered_orders(spark, market):
    assert collect_rows(quality.median_approval_lag(spark, market)) == [(4, 2.5, 1)]
    cleaned_df = quality.clean_orders(spark, market)
    approvals = dict(collect_rows(cleaned_df.select("order_id", "order_approved_at")))
    assert approvals["o3"] == datetime(2018, 9, 1, 1, 30)
    assert approvals["o5"] is None and approvals["o7"] is None


def test_product_nulls_are_imputed_with_fractional_medians(spark, market):
    assert sorted(collect_rows(quality.clean_products(spark, market)))[1:] == [
        ("p2", "sem_traducao", 15.0, 201.0, 2.0, 200.5, 15.5, 12.5, 10.5),
        ("p3", "sem_categoria", 12.5, 150.5, 1.5, 301.0, 21.0, 15.0, 11.0),
    ]
    assert sorted(collect_rows(quality.null_audit(spark, market))) == [
        ("market_products", 8, 0, 8),
        ("order_reviews", 12, 0, 12),
    ]


def test_cleaning_is_idempotent(spark, market, tmp_path):
    quality.clean_dataset(spark, market, str(tmp_path / "clean"))
    recleaned = quality.cleaned_tables(spark, tmp_path / "clean")
    for name, df in quality.cleaned_tables(spark, market).items():
        assert sorted(collect_rows(recleaned[name]), key=str) == sorted(
            collect_rows(df), key=str
        )


def test_days_are_floored_and_late_threshold_is_24_hours(spark, market):
    assert sorted(
        collect_rows(enrichment.delivered_orders(spark, market).drop("customer_id"))
    ) == [
        ("o1", 8, -1, False),
        ("o2", 11, 0, False),
        ("o3", 10, 1, True),
        ("o4", None, None, False),
        ("o6", 14, 4, True),
    ]


def test_enrichment_writes_output_tables(spark, market, tmp_path):
    assert sorted(
        collect_rows(enrichment.enrich_dataset(spark, market, str(tmp_path / "rich")))
    ) == [
        ("delivered", 5, 2),
        ("items", 6, 2),
        ("mestre", 7, 6),
        ("orders", 7, 5),
        ("products", 3, 2),
    ]
    assert spark.read.parquet(str(tmp_path / "rich" / "mestre.parquet")).count() == 7


def test_timestamp_format_is_configurable(spark, market):
    rows = [
        ("o1", "c1", "delivered", "31/01/2017 23:59"),
        ("o2", "c2", "shipped", "2017-01-05"),
    ]
    columns = ["order_id", "customer_id", "order_status", "order_purchase_timestamp"]
    raw = {**market.raw, "market_orders": spark.createDataFrame(rows, columns)}
    report_df = reports.monthly_revenue(
        spark, Marketplace(raw, Rules(time_format="dd/MM/yyyy HH:mm"))
    )
    assert collect_rows(report_df) == [("2017-01", 1, 120.0, 120.0)]


def test_cli_runs_job_with_file_and_rule_overrides(spark, exports, tmp_path, capsys):
    (exports / "vendedores.csv").write_text("seller_id\ns1\n")
    rules = {
        "first_month": "2016-12",
        "last_month": "2016-12",
        "high_freight_ratio": 1,
        "grace_days": 1,
        "long_instalments": 10,
        "top_categories": 1,
        "complaint_rules": {"Transporte": ["NÃO RECEBI", "nao chegou", "entrega"]},
    }
    (tmp_path / "rules.json").write_text(json.dumps(rules))
    options = [
        "--file",
        "market_sellers=vende*.csv",
        "--rules",
        str(tmp_path / "rules.json"),
    ]
    assert main(["run", str(exports), str(tmp_path / "out"), *options]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(REPORT_FILES)

    contents = read_report_files(tmp_path / "out")
    rows = {name[0]: text.splitlines()[1:] for name, text in contents.items()}
    assert rows["A"] == ["500.0,83.33,65.0,7,6,1"]
    assert rows["B"] == ["2016-12,1,30.0,30.0"]
    assert rows["E"] == ["20.0,4.0,1,14.29"]
    assert rows["H"] == ["5,4,1,20.0,4.0"]
    assert rows["I"] == ["false,5,83.33", "true,1,16.67"]
    assert rows["J"] == ["beauty,250.0,62.5"]
    assert rows["M"] == ["Transporte,3,60.0", "Outros / Sem detalhe suficiente,2,40.0"]


def test_cli_ingests_and_queries_tables(spark, exports, tmp_path, capsys):
    tables_dir = str(tmp_path / "tables")
    assert main(["ingest", str(exports), tables_dir]) == 0
    assert "review_comment_message" in capsys.readouterr().out
    assert main(["list"]) == 0
    assert "Report C" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "stream_payment_mix",
                tables_dir,
                "--folder",
                str(tmp_path / "state"),
            ]
        )
        == 0
    )
    assert "credit_card" in capsys.readouterr().out
    assert main(["query", "top_categories", tables_dir, "--output", str(tmp_path)]) == 0
    output_df = spark.read.parquet(str(tmp_path / "top_categories"))
    assert collect_rows(output_df) == [
        ("beauty", 250.0, 62.5),
        ("uncategorized", 100.0, 25.0),
    ]


def test_rejects_parquet_table_missing_required_column(spark, market, tmp_path):
    market.payments.drop("payment_value").write.parquet(
        str(tmp_path / "order_payments.parquet")
    )
    for query in (reports.payment_mix, stream_payment_mix):
        with pytest.raises(InputError, match="required columns payment_value"):
            query(spark, tmp_path)


def test_cli_reports_invalid_input(spark, tmp_path, capsys):
    assert main(["query", "no_such_query", str(tmp_path)]) == 1
    assert "no query named no_such_query" in capsys.readouterr().err
    assert main(["query", "payment_mix", str(tmp_path)]) == 1
    assert "order_payments" in capsys.readouterr().err


@pytest.mark.parametrize(
    "changes",
    [
        {"first_month": "2017-13"},
        {"last_month": "2016-01"},
        {"complaint_rules": {"Preço": "caro"}},
    ],
)
def test_rejects_invalid_rules(changes):
    with pytest.raises(ValueError):
        Rules.from_mapping(changes)

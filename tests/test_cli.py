import pytest

from tapledger.catalog import QUERIES
from tapledger.cli import main
from tapledger.operators.messages import ACCEPT_UNSTAMPED
from tapledger.session import temporary_settings
from tests.support.compare import to_tuples
from tests.support.data import ABSENT, time_at


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, _ in lines] == list(QUERIES)


def test_run_passes_parameters_and_writes_result(spark, data, output_dir):
    data.click(time_at(days=-9), "old", oaid="p")
    data.event("launch", "p")
    main(
        [
            "run",
            "attribute_activations",
            "--data",
            data.write(),
            "--set",
            "lookback_days=10",
            "--result",
            output_dir,
        ]
    )
    assert to_tuples(spark.read.parquet(output_dir), "plan_id") == [("old",)]


def test_run_can_accept_unstamped_messages(spark, data, output_dir):
    data.event("launch", "p", event_id=ABSENT, ts=ABSENT)
    with temporary_settings(spark, {ACCEPT_UNSTAMPED: "false"}):
        main(
            [
                "run",
                "enrich_events",
                "--data",
                data.write(),
                "--accept-unstamped",
                "--result",
                output_dir,
            ]
        )
    assert to_tuples(spark.read.parquet(output_dir), "device_key", "is_new") == [
        ("app-p", 1)
    ]


def test_stream_catches_up_on_three_sources_and_prints_result(
    spark, data, output_dir, capsys
):
    data.click(time_at(hours=-1), "spring sale", oaid="p")
    data.event("launch", "p")
    click_args = [
        "--android-clicks",
        data.deliver("android_click_log"),
        "--ios-clicks",
        data.deliver("ios_click_log"),
    ]
    main(
        [
            "stream",
            "click-attribution",
            "--source",
            data.deliver(),
            *click_args,
            "--output",
            output_dir,
            "--catch-up",
        ]
    )
    assert "spring sale" in capsys.readouterr().out


def test_serve_and_export_use_settings_file(spark, data, output_dir, tmp_path, capsys):
    data.event("launch", "p", appid="served app")
    settings_path = tmp_path / "service.toml"
    settings = {
        "output": output_dir,
        "broker.source": data.deliver(),
        "database.url": data.write(),
    }
    settings_path.write_text(
        "".join(f"{name} = '{value}'\n" for name, value in settings.items())
    )
    main(["serve", "--settings", str(settings_path), "--catch-up"])
    assert "served app" in capsys.readouterr().out
    main(
        [
            "export",
            "--settings",
            str(settings_path),
            "--output",
            str(tmp_path / "export"),
        ]
    )
    assert to_tuples(
        QUERIES["device_profiles"](spark, tmp_path / "export"), "appid"
    ) == [("served app",)]
    with pytest.raises(SystemExit):
        main(["export", "--settings", str(settings_path), "--output", data.write()])


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("run nothing --data d", "no query"),
        ("run launch_job --data d", "needs --output"),
        ("run ltv_curve --data d --output o", "use --result"),
        ("run top_payers --data d --set bottom=3", "bottom"),
        ("stream attribution --source s --output o", "needs --data"),
        ("serve --settings absent.toml", "absent.toml"),
    ],
)
def test_usage_errors_are_reported_before_spark_starts(command, complaint, capsys):
    with pytest.raises(SystemExit):
        main(command.split())
    assert complaint in capsys.readouterr().err

import pandas as pd
import pytest

from ionloom import cli
from ionloom.plans.library import confident_ids
from ionloom.settings import Cutoffs
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("job", ["quant_matrix", "replace_runs", "score_new_runs"])
def test_help_includes_job_docstring_summary(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job, "--help"])
    assert cli.discover_jobs()[job].__doc__.splitlines()[0] in capsys.readouterr().out


def test_passes_options_to_job_and_saves_result(spark, tiny_data, tmp_path):
    options = [
        "--cutoffs.protein",
        "1",
        "--cutoffs.peptide",
        "1",
        "--result",
        str(tmp_path / "ids"),
    ]
    cli.main(["confident_ids", f"{tmp_path},{tiny_data}", *options])
    saved = pd.read_parquet(tmp_path / "ids")
    assert_same_rows(
        saved, confident_ids(spark, tiny_data, cutoffs=Cutoffs(protein=1, peptide=1))
    )
    assert len(saved) > confident_ids(spark, tiny_data).count()

import pytest
from pyspark.sql import SparkSession

from roadtally.cluster import TUNING
from roadtally.sources.database import embedded_database
from tests import awkward
from tests.helpers import sample_dir, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session whose JVM and SQL time zones observe daylight saving; results must not depend on either."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", "-Duser.timezone=America/New_York")
        .config("spark.sql.session.timeZone", "America/Chicago")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config(map=TUNING)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return the directories of the sample, edge-case and empty data sets, keyed by label."""
    dirs = {"sample": sample_dir("sf0.01")}
    for label in ("awkward", "empty"):
        dirs[label] = str(tmp_path_factory.mktemp(label))
        for name, rows in awkward.tables().items():
            write_table(
                f"{dirs[label]}/{name}.parquet",
                name,
                rows if label == "awkward" else [],
            )
    return dirs


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def database(spark):
    with embedded_database(spark) as db:
        yield db

"""Where durable job state goes: the session's checkpoint folder, else its warehouse."""

from tablewright import workspace


class Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class Session:
    """A stand-in session with only the settings the work root reads."""

    def __init__(self, values, checkpoint_dir=None):
        self.conf = Conf(values)
        self._checkpoint_dir = checkpoint_dir

    @property
    def sparkContext(self):
        if self._checkpoint_dir is None:
            raise RuntimeError("no local context")
        return type("Ctx", (), {"getCheckpointDir": lambda _self: self._checkpoint_dir})()


def test_checkpoint_setting_wins():
    s = Session({"spark.checkpoint.dir": "s3://shared/ck/", "spark.sql.warehouse.dir": "s3://wh"})
    assert workspace.work_root(s) == "s3://shared/ck"


def test_context_checkpoint_folder_next():
    s = Session({"spark.sql.warehouse.dir": "s3://wh"}, checkpoint_dir="hdfs://nn/ck")
    assert workspace.work_root(s) == "hdfs://nn/ck"


def test_warehouse_last():
    s = Session({"spark.sql.warehouse.dir": "s3://wh/"})
    assert workspace.work_root(s) == "s3://wh/_tablewright"
    assert workspace.ensure_checkpoint_dir(s) is None


def test_fresh_names_are_unique_and_safe():
    a, b = workspace.fresh_database_name("Full-Refresh"), workspace.fresh_database_name("Full-Refresh")
    assert a != b and a.startswith("full_refresh_")

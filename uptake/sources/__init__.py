"""Input readers, declared schemas and table persistence."""

from uptake.sources.schemas import TABLE_SCHEMAS
from uptake.sources.tables import Tables, load_table, publish, publish_checked, read_table, save_table

__all__ = ["TABLE_SCHEMAS", "Tables", "load_table", "publish", "publish_checked", "read_table", "save_table"]

"""Jobs and reports: the ETL stages and the queries over feeds, exports and history."""

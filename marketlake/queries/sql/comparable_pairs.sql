SELECT * FROM shared_returns WHERE ticker <> peer AND shared_days >= 30 AND correlation IS NOT NULL

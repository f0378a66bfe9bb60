SELECT * FROM profit_summary

"""Environmental, social and governance (ESG) analysis of company reports and news."""

"""Column expressions shared by the reports: days, amounts, variances and bank cell parsing."""

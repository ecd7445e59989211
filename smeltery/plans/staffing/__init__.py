"""Hospital staffing filings: hours per facility, year and hours type, mixed with statewide totals."""

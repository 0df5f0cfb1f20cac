"""Monthly delay statistics per carrier and airport. Each row is a monthly aggregate, not an individual flight."""

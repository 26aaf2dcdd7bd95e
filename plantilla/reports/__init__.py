"""HR indicators: absence, performance, training, workforce, pay and organisation."""

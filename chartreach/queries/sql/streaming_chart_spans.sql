SELECT * FROM {{yearly_spans}}

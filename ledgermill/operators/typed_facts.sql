SELECT * FROM ${typed_rows} WHERE statement IN ('zyzb', 'zcfzb', 'lrb', 'xjllb')

FROM {{histogram_of(entities)}}
